"""Ready-to-run jobs over a folder of tables.

Every function takes a Spark session and the folder holding the Parquet tables ``worklist``,
``lookup_responses``, ``company_snapshots`` and, for some reviews, ``audit_responses``
(``<folder>/<name>.parquet``), and returns a DataFrame. Jobs that write (snapshot stores, landed tables, current-state versions) write under a
fresh folder of the cluster's shared checkpoint folder and return what they wrote, read back.

Parameters that a scheduler would pass (run date, date ranges, k) have defaults here; the library
functions they call take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.operators import activities, activity_reports, analytics, merge, ownership, reviews
from regflow.operators import double_registrations as registrations
from regflow.plans import current, daily
from regflow.plans.snapshot import company_snapshot as build_company_snapshot
from regflow.plans.snapshot import registry_records
from regflow.schemas import BRASIL_API, RECEITA
from regflow.sources import landing, outages, registry, worklist
from regflow.sources.fetch import compact_landing, land_attempts, landed_answers, read_landed
from regflow.sources.snapshot_store import DYNAMIC, STATIC, read_snapshot, write_snapshot
from regflow.streaming import alerts, incremental
from regflow.workspace import run_dir, staged

# The run date the single-date jobs process unless told otherwise.
RUN_DATE = "2024-01-15"
# The calendar range checked for days without work.
CALENDAR_FIRST, CALENDAR_LAST = "2024-01-01", "2024-03-31"
# The stored range read back by read_snapshot.
READ_FIRST, READ_LAST = "2023-11-01", "2023-11-30"
OLDEST_K = 10
# The merged date whose current-state table is reproduced.
AS_OF_DATE = "2024-01-31"
# The run dates that are planned ahead.
PLAN_FIRST, PLAN_DAYS = "2024-04-01", 30
# The processing dates whose share capital is summed up.
CAPITAL_FIRST, CAPITAL_LAST = "2023-11-01", "2023-12-15"
# Failed lookups in a row that raise an alert for a key.
FAILURE_LIMIT = 3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _snapshots(spark, base_dir):
    return table(spark, base_dir, "company_snapshots")


def _responses(spark, base_dir):
    return table(spark, base_dir, "lookup_responses")


def _worklist(spark, base_dir):
    return table(spark, base_dir, "worklist")


def _state(spark, base_dir, fields=None):
    return analytics.latest_company_state(_snapshots(spark, base_dir), fields)


def _receita(spark, base_dir):
    return registry_records(_responses(spark, base_dir))[0]


# --- analyses over stored snapshots -------------------------------------------------------------


def latest_company_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per company from its latest stored processing date."""
    return _state(spark, base_dir)


def capital_over_time_by_start_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and total capital per start-of-business year."""
    return analytics.capital_over_time_by_start_year(
        _state(spark, base_dir, ["data_inicio_atividade", "capital_social"])
    )


def capital_over_time_by_processing_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and total capital per processing date."""
    return analytics.capital_over_time_by_processing_date(_snapshots(spark, base_dir))


def country_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies per country with the leading country flagged."""
    return analytics.country_distribution(_state(spark, base_dir, ["pais"]))


def capital_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and total share capital per country, from each company's latest state."""
    return analytics.capital_by_country(_state(spark, base_dir, ["pais", "capital_social"]))


def oldest_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten companies with the earliest start-of-business date."""
    state = _state(spark, base_dir, ["nome", "data_inicio_atividade", "capital_social"])
    return analytics.oldest_companies(state, OLDEST_K)


def capital_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capital change between a company's consecutive processing dates."""
    return analytics.capital_change_log(_snapshots(spark, base_dir))


def approx_distinct_companies_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct companies per processing date."""
    return analytics.approx_distinct_companies_by_date(_snapshots(spark, base_dir))


def snapshot_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counts per processing date of the stored snapshots."""
    return analytics.snapshot_quality_report(_snapshots(spark, base_dir))


def unparseable_start_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose start date the time-based analyses cannot read."""
    return analytics.unparseable_start_dates(_state(spark, base_dir, ["data_inicio_atividade"]))


# --- worklist -----------------------------------------------------------------------------------


def worklist_for_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The worklist items of the run date."""
    return worklist.worklist_for_date(_worklist(spark, base_dir), RUN_DATE)


def worklist_split_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw tokens of the run date's lists, in order."""
    return worklist.worklist_split_keys(_worklist(spark, base_dir), RUN_DATE)


def daily_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct cleaned keys of the run date; fails when there is none."""
    keys = worklist.daily_keys(_worklist(spark, base_dir), RUN_DATE)
    return worklist.require_keys(keys, RUN_DATE)


def worklist_token_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worklist quality per date."""
    return worklist.worklist_token_audit(_worklist(spark, base_dir))


def missing_worklist_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of the calendar range without any key to process."""
    return worklist.missing_worklist_days(_worklist(spark, base_dir), CALENDAR_FIRST, CALENDAR_LAST)


# --- landed answers -----------------------------------------------------------------------------


def dedupe_landed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed answers without redelivered copies, written as a new landing table."""
    path = run_dir(spark, "landing-deduped")
    land_attempts(landing.dedupe_landed_responses(_responses(spark, base_dir)), path, arrange=False)
    return read_landed(spark, path)


def latest_response_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen answer per run date, registry and key."""
    return landing.latest_response_per_key(_responses(spark, base_dir))


def lookup_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts per run date, registry and outcome."""
    return landing.lookup_outcomes(_responses(spark, base_dir))


def lookup_attempt_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run date, registry and key: how the lookups went."""
    return landing.lookup_attempt_summary(_responses(spark, base_dir))


def parse_receita(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every successful Receita answer as a typed record, unreadable bodies set aside."""
    return registry.parse_receita(_responses(spark, base_dir), registry.QUARANTINE)


def parse_brasil_api(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every successful Brasil API answer as a typed record, unreadable bodies set aside."""
    return registry.parse_brasil_api(_responses(spark, base_dir), registry.QUARANTINE)


def quarantine_unparseable_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful-status answers whose body cannot be read, stored with body and reason."""
    path = run_dir(spark, "quarantine")
    quarantined = registry.quarantine_unparseable_bodies(_responses(spark, base_dir), keep_body=True)
    quarantined.write.partitionBy("source").parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path).select("response_id", "data", "source", "cnpj", "reason")


def body_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undeclared top-level fields in the registries' answers."""
    return registry.body_schema_drift(_responses(spark, base_dir))


# --- the snapshot's building blocks -------------------------------------------------------------


def normalize_company_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receita keys with their punctuation removed."""
    keyed = merge.normalize_keys(_receita(spark, base_dir))
    return keyed.select("data", "requested", "cnpj_raw", "cnpj")


def select_company_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Receita columns the snapshot needs."""
    return activities.select_company_columns(_receita(spark, base_dir))


def explode_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per activity element of every Receita record."""
    return activities.explode_activities(_receita(spark, base_dir))


def filter_non_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity elements whose code and text carry content."""
    return activities.filter_non_blank(activities.explode_activities(_receita(spark, base_dir)))


def activity_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid activity element as its display label."""
    elements = activities.filter_non_blank(activities.explode_activities(_receita(spark, base_dir)))
    return activities.label_activities(elements)


def first_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest secondary label per run date and key."""
    return activities.first_per_key(activity_label(spark, base_dir))


def join_replace_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receita rows with the primary-activity array replaced by its labels through a join."""
    receita = _receita(spark, base_dir)
    labels = activities.label_activities(activities.filter_non_blank(activities.explode_activities(receita)))
    return activities.join_replace_column(activities.select_company_columns(receita), labels)


def flatten_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receita records with both activity arrays replaced by labels."""
    return activities.flatten_activities(_receita(spark, base_dir))


def activity_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The principal and first-secondary label tables, stacked."""
    return activities.activity_tables(_receita(spark, base_dir))


def coalesce_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone and name taken from the first source that has them."""
    receita, brasil_api = registry_records(_responses(spark, base_dir))
    return merge.coalesce_by_priority(receita, brasil_api)


def enrich_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receita companies merged with their Brasil API record of the same date."""
    receita, brasil_api = registry_records(_responses(spark, base_dir))
    return merge.enrich_companies(receita, brasil_api)


def stamp_processing_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged rows of the run date stamped with it as processing date."""
    return merge.stamp_processing_date(enrich_companies(spark, base_dir), RUN_DATE)


def unmatched_registry_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of a run date known to only one registry."""
    receita, brasil_api = registry_records(_responses(spark, base_dir))
    return merge.unmatched_registry_keys(receita, brasil_api)


def company_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged company table of every run date in the landed answers."""
    return build_company_snapshot(_responses(spark, base_dir))


# --- the snapshot store -------------------------------------------------------------------------


def _stored_history(spark: SparkSession, base_dir: str, label: str) -> str:
    """A new snapshot store holding the stored company snapshots."""
    path = run_dir(spark, label)
    write_snapshot(_snapshots(spark, base_dir), path, STATIC)
    return path


def write_snapshot_dynamic(spark: SparkSession, base_dir: str) -> DataFrame:
    """New snapshot rows written over the stored history, replacing only their dates."""
    path = _stored_history(spark, base_dir, "store-dynamic")
    write_snapshot(company_snapshot(spark, base_dir), path, DYNAMIC)
    return read_snapshot(spark, path)


def write_snapshot_static(spark: SparkSession, base_dir: str) -> DataFrame:
    """New snapshot rows written over the stored history, replacing all of it."""
    path = _stored_history(spark, base_dir, "store-static")
    write_snapshot(company_snapshot(spark, base_dir), path, STATIC)
    return read_snapshot(spark, path)


def read_snapshot_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshot partitions of a date range, read back with the declared schema."""
    path = _stored_history(spark, base_dir, "store-read")
    return read_snapshot(spark, path, READ_FIRST, READ_LAST)


# --- the daily job and around it ----------------------------------------------------------------


def _daily(spark: SparkSession, base_dir: str, snapshot_dir: str) -> daily.DailyRun:
    return daily.run_daily_snapshot(
        spark,
        _worklist(spark, base_dir),
        RUN_DATE,
        landed_answers(_responses(spark, base_dir)),
        run_dir(spark, "landing"),
        snapshot_dir,
    )


def daily_company_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job for the run date; returns the partition it wrote."""
    run = _daily(spark, base_dir, run_dir(spark, "store-daily"))
    return daily.daily_snapshot_rows(spark, run)


def rerun_snapshot_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job rerun into a store holding the history; returns the whole store."""
    path = _stored_history(spark, base_dir, "store-rerun")
    _daily(spark, base_dir, path)
    return read_snapshot(spark, path)


def _backfill_store(spark: SparkSession, base_dir: str) -> str:
    path = run_dir(spark, "store-backfill")
    daily.run_backfill(_worklist(spark, base_dir), _responses(spark, base_dir), path)
    return path


def _backfilled(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_snapshot(spark, _backfill_store(spark, base_dir))


def backfill_company_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job for every worklist date; returns the partitions of the dates that succeeded."""
    return _backfilled(spark, base_dir)


def _built(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows of every worklist date that succeeds, built but not written."""
    built = daily.build_snapshots(
        _worklist(spark, base_dir), _responses(spark, base_dir), stage_dir=run_dir(spark, "built")
    )
    return built.rows


def _history_and_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshot rows together with every newly built row."""
    new = _built(spark, base_dir)
    return _snapshots(spark, base_dir).select(*new.columns).unionByName(new)


def country_distribution_after_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country distribution over the history and every newly built date."""
    state = analytics.latest_company_state(_history_and_backfill(spark, base_dir), ["pais"])
    return analytics.country_distribution(state)


def capital_over_time_after_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capital per processing date over the history and every newly built date."""
    return analytics.capital_over_time_by_processing_date(_history_and_backfill(spark, base_dir))


def oldest_companies_after_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten oldest companies over the history and every newly built date."""
    fields = ["nome", "data_inicio_atividade", "capital_social"]
    state = analytics.latest_company_state(_history_and_backfill(spark, base_dir), fields)
    return analytics.oldest_companies(state, OLDEST_K)


def upsert_current_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-state table after merging every newly built date into the history."""
    new_rows = _built(spark, base_dir)
    return current.upsert_current_companies(
        spark, _snapshots(spark, base_dir), new_rows, run_dir(spark, "current")
    )


def missing_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookups of the run date still lacking a successful answer."""
    return daily.missing_lookups(_worklist(spark, base_dir), _responses(spark, base_dir), RUN_DATE)


def extract_registries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the extract stage for the run date; returns the outcome of every lookup it landed."""
    listed, landing_dir = _worklist(spark, base_dir), run_dir(spark, "landing")
    daily.extract_stage(spark, listed, RUN_DATE, landed_answers(_responses(spark, base_dir)), landing_dir)
    return daily.extract_registries(listed, read_landed(spark, landing_dir, RUN_DATE), RUN_DATE)


def daily_run_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worklist dates whose daily run would fail, with the reason."""
    return daily.daily_run_failures(_worklist(spark, base_dir), _responses(spark, base_dir))


def lookup_coverage_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per worklist date, how many listed keys each registry answered, both and neither."""
    return daily.lookup_coverage_by_date(_worklist(spark, base_dir), _responses(spark, base_dir))


def keys_never_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed keys that no registry ever answered successfully."""
    return daily.keys_never_resolved(_worklist(spark, base_dir), _responses(spark, base_dir))


# --- reviews and histories ----------------------------------------------------------------------


def company_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The partners of each company on every run date, stored by processing date."""
    path, partners = run_dir(spark, "partners"), reviews.company_partners(_responses(spark, base_dir))
    partners.hint("rebalance", "data_processamento").write.partitionBy("data_processamento").parquet(path)
    return spark.read.schema(partners.schema).parquet(path)


def _audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "audit_responses")


def company_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of companies tied together by common partners or ownership."""
    return reviews.company_groups(_audit(spark, base_dir))


def secondary_activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secondary activity code of each company and which registry lists it."""
    return reviews.secondary_activity_codes(_audit(spark, base_dir))


def tax_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tax regimes of each company by year."""
    return reviews.tax_regimes(_audit(spark, base_dir))


def reconcile_registries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose name or share capital differs between the registries."""
    return reviews.reconcile_registries(_audit(spark, base_dir))


def ultimate_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final owners of every company, behind all layers of companies."""
    return ownership.ultimate_owners(_audit(spark, base_dir))


def double_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of companies with nearly the same name at nearly the same address."""
    return registrations.double_registrations(_audit(spark, base_dir))


def company_state_at_partner_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state each company was in when each of its partners joined."""
    return ownership.company_state_at_partner_entry(_audit(spark, base_dir), company_versions(spark, base_dir))


def companies_by_place_and_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies by state, municipality and activity, with all subtotals."""
    return activity_reports.companies_by_place_and_activity(_audit(spark, base_dir))


def activities_found_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of activities that companies combine, with their lift."""
    return activity_reports.activities_found_together(_audit(spark, base_dir))


def capital_quantiles_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical share capital per activity over a range of dates, from summaries stored per date."""
    path = run_dir(spark, "capital-summaries")
    activity_reports.store_capital_summaries(_snapshots(spark, base_dir), path)
    return activity_reports.capital_quantiles_by_activity(spark, path, CAPITAL_FIRST, CAPITAL_LAST)


def registry_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of time in which a registry answered no lookup."""
    return outages.registry_outages(_responses(spark, base_dir))


def plan_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan the coming run dates, write their worklist and return the keys it lists."""
    plan = staged(worklist.plan_worklist(_worklist(spark, base_dir), _responses(spark, base_dir), PLAN_FIRST, PLAN_DAYS), "plan")
    written = staged(worklist.worklist_items(plan), "planned-worklist")
    return worklist.keys_by_date(written).join(plan, ["data", "cnpj"]).select("data", "cnpj", "last_answered")


def company_dossier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything known about each company in one row."""
    built, snapshots, audit = staged(_built(spark, base_dir), "built-rows"), _snapshots(spark, base_dir), _audit(spark, base_dir)
    # Most results come from the same records, so each answer is parsed once and only the fields they use are kept.
    receita = reviews.latest_records(audit, RECEITA).select("requested", "nome", "capital_social", "atividades_secundarias")
    brasil_api = reviews.latest_records(audit, BRASIL_API).select("requested", "razao_social", "capital_social", "qsa", "cnaes_secundarios")
    receita, brasil_api = staged(receita, "receita-records"), staged(brasil_api, "brasil-api-records")
    return reviews.company_dossier(
        current=current.upsert_current_companies(spark, snapshots, built, run_dir(spark, "current")),
        versions=analytics.company_versions(snapshots.select(*built.columns).unionByName(built)),
        groups=reviews.groups_in(brasil_api),
        owners=ownership.owners_in(brasil_api),
        activity_codes=reviews.activity_codes_in(receita, brasil_api),
        differences=reviews.differences_between(receita, brasil_api),
    )


def validate_worklist_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check digits of every listed key, right or wrong."""
    return worklist.validate_worklist_keys(_worklist(spark, base_dir))


def company_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every company over the history and every newly built date."""
    return analytics.company_versions(_history_and_backfill(spark, base_dir))


def current_companies_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-state table as it stood after merging the dates up to a past one."""
    store = run_dir(spark, "current-as-of")
    current.upsert_current_companies(spark, _snapshots(spark, base_dir), _built(spark, base_dir), store)
    return current.read_current(spark, store, as_of=AS_OF_DATE)


def landing_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed answers rewritten into few large files per run date and source."""
    landed, compacted = run_dir(spark, "landing-arrived"), run_dir(spark, "landing-compacted")
    land_attempts(_responses(spark, base_dir), landed, arrange=False)
    compact_landing(spark, landed, compacted)
    rows = read_landed(spark, compacted)
    # A partition cannot be named by an empty string and comes back null; neither column is ever null.
    return rows.fillna("", ["data", "source"])


# --- streams ------------------------------------------------------------------------------------


def _stream_folders(spark: SparkSession, label: str) -> incremental.StreamFolders:
    base = run_dir(spark, label)
    return incremental.StreamFolders(f"{base}/landing", f"{base}/output", f"{base}/checkpoint")


def _table_pattern(base_dir: str, name: str) -> str:
    """A glob matching exactly one table file: file streams read folders or patterns, not files."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def stream_company_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company snapshots kept current over the landed answers read as a stream, until all are read."""
    folders = _stream_folders(spark, "stream-snapshots")
    stream = incremental.read_response_stream(spark, _table_pattern(base_dir, "lookup_responses"))
    incremental.stream_company_snapshots(stream, folders).awaitTermination()
    return incremental.read_stream_snapshots(spark, folders)


def stream_lookup_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup outcome counts kept current over the landed answers read as a stream."""
    folders = _stream_folders(spark, "stream-outcomes")
    stream = incremental.read_response_stream(spark, _table_pattern(base_dir, "lookup_responses"))
    incremental.stream_lookup_outcomes(stream, folders).awaitTermination()
    return incremental.read_stream_outcomes(spark, folders)


def failing_key_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for keys whose lookups keep failing, over the landed answers read as a stream."""
    folders = _stream_folders(spark, "stream-alerts")
    stream = incremental.read_response_stream(spark, _table_pattern(base_dir, "lookup_responses"))
    alerts.stream_failing_keys(stream, folders, FAILURE_LIMIT).awaitTermination()
    return alerts.read_alerts(spark, folders)
