"""The daily job and the jobs around it: backfill, rerun, resume and the landing report.

Daily job for run date D:

1. read every worklist item of D and clean its keys; stop before any lookup when there is none;
2. look every key up once per registry and land every attempt as Parquet;
3. report the failed lookups; stop before writing when every lookup failed;
4. parse the chosen answers by their schemas; stop when a chosen Brasil API answer holds anything but
   a whole number in an integer field, and leave out other answers that do not fit;
5. merge the two registries into company rows and replace partition D of the snapshot store.

The backfill computes all worklist dates at once rather than looping over them: every step above
is a set operation keyed by date, failing dates are found by aggregation, and the rows of all
succeeding dates are written in one dynamic partition overwrite.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.plans.snapshot import snapshot_rows
from regflow.schemas import BRASIL_API, RECEITA, SNAPSHOT_COLUMNS, SOURCES
from regflow.sources.fetch import Fetcher, land_attempts, read_landed, requests_for
from regflow.sources.landing import latest_response_per_key, lookup_state, successes
from regflow.sources.registry import CORRUPT, PERMISSIVE, has_bad_integer, parse_bodies
from regflow.sources.snapshot_store import DYNAMIC, clear_dates, read_snapshot, write_snapshot
from regflow.sources.worklist import daily_keys, keys_by_date, require_keys, set_invalid_keys_aside
from regflow.workspace import run_dir

log = logging.getLogger(__name__)

NO_KEYS = "no_keys"
UNREADABLE_ANSWER = "unreadable_brasil_api_answer"
ALL_LOOKUPS_FAILED = "all_lookups_failed"


class RunFailed(RuntimeError):
    """A run date could not produce a snapshot; nothing was written for it."""

    def __init__(self, run_date: str, reason: str, detail: str = ""):
        super().__init__(f"run date {run_date} failed: {reason}{': ' + detail if detail else ''}")
        self.run_date = run_date
        self.reason = reason


@dataclass
class DailyRun:
    """What one daily run did."""

    run_date: str
    keys: int
    failed_lookups: int
    landing_dir: str
    snapshot_dir: str


@dataclass
class ParsedAnswers:
    """The chosen answers of a set of lookups, read by their schemas.

    ``receita`` and ``brasil_api`` hold the records whose body fits the schema, with the fields a
    snapshot needs; ``unreadable`` lists the Brasil API answers (data, requested) with a bad value
    in an integer field; ``answered_dates`` lists the run dates with any success, readable or not.
    """

    receita: DataFrame
    brasil_api: DataFrame
    unreadable: DataFrame
    answered_dates: DataFrame


RECEITA_FIELDS = ["cnpj", "nome", "telefone", "atividade_principal", "atividades_secundarias"]
BRASIL_API_FIELDS = [
    "cnpj", "pais", "razao_social", "ddd_telefone_1", "ddd_telefone_2", "data_inicio_atividade",
    "cnae_fiscal_descricao", "capital_social",
]


def chosen_answers(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The chosen answer of every request (data, source, cnpj) that has one.

    Answers are chosen before they meet the requests: the choice combines map-side, so a key that
    was retried very often is one row by the time it is shuffled.
    """
    return latest_response_per_key(responses).join(requests, ["data", "source", "cnpj"], "left_semi")


def parse_answers(chosen: DataFrame, stage_dir: str | None = None) -> ParsedAnswers:
    """Read each lookup's chosen answer, parsing every body exactly once.

    With ``stage_dir`` both typed tables are written there and read back, so later steps
    (failure checks, the merge, the write) read Parquet instead of parsing JSON again, and a lost
    executor does not send the job back to the landed bodies.
    """
    spark = chosen.sparkSession
    chosen = chosen.select("data", "source", F.col("cnpj").alias("requested"), "body")
    receita, brasil_api = (
        parse_bodies(chosen.where(F.col("source") == source).drop("source"), source, PERMISSIVE)
        .withColumn("fits", F.col(CORRUPT).isNull())
        .withColumn("bad_integer", ~F.col("fits") & has_bad_integer(F.col(CORRUPT), source))
        .select("data", "requested", *fields, "fits", "bad_integer")
        for source, fields in ((RECEITA, RECEITA_FIELDS), (BRASIL_API, BRASIL_API_FIELDS))
    )
    if stage_dir:
        receita.write.parquet(f"{stage_dir}/receita")
        brasil_api.write.parquet(f"{stage_dir}/brasil_api")
        receita = spark.read.parquet(f"{stage_dir}/receita")
        brasil_api = spark.read.parquet(f"{stage_dir}/brasil_api")
        answered = receita.select("data").unionByName(brasil_api.select("data")).distinct()
    else:
        answered = chosen.select("data").distinct()
    unreadable = brasil_api.where("bad_integer").select("data", "requested")
    readable = [r.where("fits").drop("fits", "bad_integer") for r in (receita, brasil_api)]
    return ParsedAnswers(*readable, unreadable, answered)


def failed_lookups(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Requests (data, source, cnpj) without a successful attempt."""
    done = successes(attempts).select("data", "source", "cnpj").distinct()
    return requests.join(done, ["data", "source", "cnpj"], "left_anti")


@dataclass
class Extracted:
    """What the extract stage of a run date produced."""

    run_date: str
    keys: int
    requests: int
    failed_lookups: int
    parsed: ParsedAnswers


def extract_stage(
    spark: SparkSession,
    worklist: DataFrame,
    run_date: str,
    fetcher: Fetcher,
    landing_dir: str,
    stage_dir: str | None = None,
    invalid_keys_dir: str | None = None,
) -> Extracted:
    """Look the run date's keys up in both registries, land every attempt, then parse.

    Fails before any lookup when the date has no key. The number of failed lookups (requests
    without a successful answer) is logged and returned; only successful bodies are parsed, into
    a Receita table and a Brasil API table staged under ``stage_dir``.

    With ``invalid_keys_dir``, keys whose check digits are wrong are written there, by run date, and
    not looked up. Without it every key is.
    """
    if invalid_keys_dir:
        keys = require_keys(set_invalid_keys_aside(worklist, run_date, invalid_keys_dir), run_date)
    else:
        keys = require_keys(daily_keys(worklist, run_date), run_date)
    requests = requests_for(keys).withColumn("data", F.lit(run_date))
    land_attempts(fetcher(requests, run_date), landing_dir)
    landed = read_landed(spark, landing_dir, run_date)
    n_requests = requests.count()
    failed = failed_lookups(requests, landed).count()
    log.info("run date %s: %d of %d lookups failed", run_date, failed, n_requests)
    parsed = parse_answers(chosen_answers(landed, requests), stage_dir or run_dir(spark, f"extract-{run_date}"))
    return Extracted(run_date, n_requests // len(SOURCES), n_requests, failed, parsed)


def run_daily_snapshot(
    spark: SparkSession,
    worklist: DataFrame,
    run_date: str,
    fetcher: Fetcher,
    landing_dir: str,
    snapshot_dir: str,
    stage_dir: str | None = None,
    invalid_keys_dir: str | None = None,
) -> DailyRun:
    """Run the daily job for one date; raises :class:`RunFailed` and writes nothing on failure.

    Intermediate typed tables go to ``stage_dir`` (a new folder under the shared checkpoint
    folder when not given). ``invalid_keys_dir`` is that of :func:`extract_stage`.
    """
    extracted = extract_stage(spark, worklist, run_date, fetcher, landing_dir, stage_dir, invalid_keys_dir)
    if extracted.failed_lookups == extracted.requests:
        raise RunFailed(run_date, ALL_LOOKUPS_FAILED, f"{extracted.failed_lookups} lookups")
    parsed = extracted.parsed
    unreadable = parsed.unreadable.select("requested").limit(5).collect()
    if unreadable:
        keys_text = ", ".join(r["requested"] for r in unreadable)
        raise RunFailed(run_date, UNREADABLE_ANSWER, f"keys {keys_text}")

    write_snapshot(snapshot_rows(parsed.receita, parsed.brasil_api), snapshot_dir, DYNAMIC)
    if parsed.receita.isEmpty():
        clear_dates(spark, snapshot_dir, [run_date])
    return DailyRun(run_date, extracted.keys, extracted.failed_lookups, landing_dir, snapshot_dir)


def daily_snapshot_rows(spark: SparkSession, run: DailyRun) -> DataFrame:
    """The partition a daily run wrote, read back (empty when it wrote no row)."""
    return read_snapshot(spark, run.snapshot_dir, run.run_date, run.run_date)


@dataclass
class Backfill:
    """The outcome of building snapshots for many dates: rows of the dates that succeeded, one row per
    failed date with its reason, and the dates that succeeded without a row."""

    rows: DataFrame
    failures: DataFrame
    empty_dates: DataFrame


def build_snapshots(
    worklist: DataFrame, responses: DataFrame, run_dates: DataFrame | None = None, stage_dir: str | None = None
) -> Backfill:
    """Snapshot rows of every worklist date (or of ``run_dates``, a one-column ``data`` frame).

    A date fails, gives no rows and does not stop the others when it has no key, when every
    lookup of its keys failed, or when a chosen Brasil API answer of one of its keys has a bad value
    in an integer field. Answers count for their run date however late they were requested.
    """
    if run_dates is not None:
        run_dates = run_dates.select("data").distinct()
        worklist, responses = (t.join(run_dates, "data", "left_semi") for t in (worklist, responses))
    dates = worklist.select("data").distinct()
    keys = keys_by_date(worklist)
    requests = keys.select("data", F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"), "cnpj")
    parsed = parse_answers(chosen_answers(responses, requests), stage_dir)

    keyed_dates = keys.select("data").distinct()
    unreadable_dates = parsed.unreadable.select("data").distinct()
    failures = (
        dates.join(keyed_dates.withColumn("k", F.lit(True)), "data", "left")
        .join(parsed.answered_dates.withColumn("s", F.lit(True)), "data", "left")
        .join(unreadable_dates.withColumn("u", F.lit(True)), "data", "left")
        .select(
            "data",
            F.when(F.col("k").isNull(), F.lit(NO_KEYS))
            .when(F.col("s").isNull(), F.lit(ALL_LOOKUPS_FAILED))
            .when(F.col("u").isNotNull(), F.lit(UNREADABLE_ANSWER))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    # One row per failed run date at most: a calendar's worth, never the data itself.
    failed = [(r["data"], r["reason"]) for r in failures.collect()]
    failed_dates = [d for d, _ in failed]
    rows = snapshot_rows(parsed.receita, parsed.brasil_api)
    if failed_dates:
        rows = rows.where(~F.col("data_processamento").isin(failed_dates))
    spark = worklist.sparkSession
    failures = spark.createDataFrame(failed, "data string, reason string")
    empty_dates = keyed_dates.join(parsed.receita.select("data").distinct(), "data", "left_anti")
    return Backfill(rows.select(*SNAPSHOT_COLUMNS), failures, empty_dates.join(failures, "data", "left_anti"))


def run_backfill(worklist: DataFrame, responses: DataFrame, snapshot_dir: str, stage_dir: str | None = None) -> Backfill:
    """Build every worklist date and write the succeeding dates' partitions in one write.

    Partitions of other dates are left untouched; failed dates are logged with their reason.
    """
    spark = worklist.sparkSession
    built = build_snapshots(worklist, responses, stage_dir=stage_dir or run_dir(spark, "backfill"))
    for row in built.failures.orderBy("data").collect():
        log.warning("run date %s failed: %s", row["data"], row["reason"])
    write_snapshot(built.rows, snapshot_dir, DYNAMIC)
    clear_dates(spark, snapshot_dir, [r["data"] for r in built.empty_dates.collect()])
    return built


def missing_lookups(worklist: DataFrame, responses: DataFrame, run_date: str) -> DataFrame:
    """Requests (source, cnpj) of a run date that still lack a successful landed answer."""
    requests = requests_for(daily_keys(worklist, run_date)).withColumn("data", F.lit(run_date))
    day = responses.where(F.col("data") == F.lit(run_date))
    return failed_lookups(requests, day).select("source", "cnpj")


def resume_lookups(
    spark: SparkSession, worklist: DataFrame, run_date: str, fetcher: Fetcher, landing_dir: str
) -> DataFrame:
    """Look up only what a stopped run left without success, appending to the landed attempts.

    Returns the requests that were retried. Landed successes are never rewritten.
    """
    # Written first: once the new attempts are landed, the same question has another answer.
    path = run_dir(spark, f"resume-{run_date}")
    missing_lookups(worklist, read_landed(spark, landing_dir, run_date), run_date).write.parquet(path)
    missing = spark.read.schema("source string, cnpj string").parquet(path)
    if not missing.isEmpty():
        land_attempts(fetcher(missing, run_date), landing_dir)
    return missing


def extract_registries(worklist: DataFrame, responses: DataFrame, run_date: str) -> DataFrame:
    """Outcome of every key's lookups in both registries on a run date, before parsing."""
    requests = requests_for(daily_keys(worklist, run_date))
    state = lookup_state(responses.where(F.col("data") == F.lit(run_date))).drop("data")
    return requests.join(state, ["source", "cnpj"], "left").select(
        "source",
        "cnpj",
        F.coalesce(F.col("attempts"), F.lit(0).cast("bigint")).alias("attempts"),
        F.coalesce(F.col("succeeded"), F.lit(False)).alias("succeeded"),
        "status",
    )


def keys_never_resolved(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed keys that no lookup of a registry ever answered successfully, on any date."""
    listed = keys_by_date(worklist).groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("dates_listed"), F.max("data").alias("last_listed")
    )
    requests = listed.select(
        F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"), "cnpj", "dates_listed", "last_listed"
    )
    resolved = successes(responses).select("source", "cnpj").distinct()
    return requests.join(resolved, ["source", "cnpj"], "left_anti")


def daily_run_failures(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Per worklist date whose daily run would fail, the reason: no_keys, all_lookups_failed or
    unreadable_brasil_api_answer. Dates that would succeed give no row."""
    return build_snapshots(worklist, responses).failures


def lookup_coverage_by_date(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Per worklist date with keys: how many keys got a successful answer from each registry,
    from both and from neither (answers landed for that run date only)."""
    keys = keys_by_date(worklist)
    answered = (
        successes(responses.where(F.col("source").isin(list(SOURCES))))
        .groupBy("data", "cnpj")
        .agg(
            F.max(F.col("source") == F.lit(RECEITA)).alias("receita"),
            F.max(F.col("source") == F.lit(BRASIL_API)).alias("brasil_api"),
        )
    )
    both = F.coalesce(F.col("receita") & F.col("brasil_api"), F.lit(False))
    neither = F.col("receita").isNull() | (~F.col("receita") & ~F.col("brasil_api"))
    return (
        keys.join(answered, ["data", "cnpj"], "left")
        .groupBy("data")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.coalesce(F.col("receita"), F.lit(False))).alias("receita_answered"),
            F.count_if(F.coalesce(F.col("brasil_api"), F.lit(False))).alias("brasil_api_answered"),
            F.count_if(both).alias("both_answered"),
            F.count_if(neither).alias("none_answered"),
        )
    )
