"""Reading registry answers into typed records by the fixed schemas.

Bodies are parsed on the executors with ``from_json``. A body that is a JSON object but holds a
value its schema cannot take (``10.5`` in an integer field, a string in a boolean, a number where an
object belongs) does not fit. By default such a body fails the job, as the daily load requires; the
quarantine mode sets it aside instead, and :func:`quarantine_unparseable_bodies` lists it with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructField, StructType

from regflow.functions.columns import is_json_object
from regflow.schemas import BRASIL_API, RECEITA, SOURCE_SCHEMAS
from regflow.sources.landing import latest_response_per_key, successes

CORRUPT = "_corrupt_record"

FAIL = "fail"
QUARANTINE = "quarantine"
PERMISSIVE = "permissive"


# A number with a fraction or an exponent as the value of a field. Quoted, it keeps its exact text in a
# string field, and an integer field still rejects it.
_DECIMAL_VALUE = r'([A-Za-z0-9_]"\s*:\s*)(-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))(?=\s*[,}])'


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])


def _parsed(body: Column, source: str, mode: str) -> Column:
    body = F.regexp_replace(body, _DECIMAL_VALUE, '$1"$2"')
    if mode == FAIL:
        return F.from_json(body, SOURCE_SCHEMAS[source], {"mode": "FAILFAST"})
    return _permissive(body, SOURCE_SCHEMAS[source])


def _permissive(body: Column, schema: StructType) -> Column:
    return F.from_json(
        body, _with_corrupt(schema), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )


def _integers_as_text(kind: DataType) -> DataType:
    if isinstance(kind, IntegralType):
        return StringType()
    if isinstance(kind, ArrayType):
        return ArrayType(_integers_as_text(kind.elementType), kind.containsNull)
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _integers_as_text(f.dataType), f.nullable) for f in kind])
    return kind


def has_bad_integer(body: Column, source: str) -> Column:
    """True when an integer field of the record holds anything but a whole number.

    Each field with integers is read alone: the value is bad when the field fits only once its
    integers may be text.
    """
    bad = F.lit(False)
    for field in SOURCE_SCHEMAS[source]:
        loose = StructField(field.name, _integers_as_text(field.dataType), field.nullable)
        if loose != field:
            strict, relaxed = (_permissive(body, StructType([f]))[CORRUPT] for f in (field, loose))
            bad = bad | (strict.isNotNull() & relaxed.isNull())
    return bad


def parse_bodies(rows: DataFrame, source: str, mode: str = FAIL, keep: list[str] | None = None) -> DataFrame:
    """The kept columns of ``rows`` followed by every field of the source's record.

    The record is produced by a generator, so each body is parsed once even when later filters
    refer to its fields. ``mode`` is ``fail`` (a body that does not fit raises), ``quarantine``
    (such bodies are dropped) or ``permissive`` (they stay, with ``_corrupt_record`` set).
    """
    keep = keep if keep is not None else [c for c in rows.columns if c != "body"]
    parsed = rows.select(*keep, F.inline(F.array(_parsed(F.col("body"), source, mode))))
    if mode == QUARANTINE:
        parsed = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return parsed


def successes_of(responses: DataFrame, source: str) -> DataFrame:
    """The successful attempts of one source, once per response_id."""
    return successes(responses.where(F.col("source") == F.lit(source))).dropDuplicates(["response_id"])


def _count(array: Column) -> Column:
    return F.when(array.isNotNull(), F.size(array))


def parse_receita(responses: DataFrame, mode: str = FAIL) -> DataFrame:
    """Every successful Receita answer as a typed record: scalar fields and list sizes."""
    rec = parse_bodies(
        successes_of(responses, RECEITA).select("response_id", "data", F.col("cnpj").alias("requested"), "body"),
        RECEITA,
        mode,
    )
    return rec.select(
        "response_id",
        "data",
        "requested",
        F.col("status").alias("record_status"),
        "cnpj",
        "nome",
        "telefone",
        "abertura",
        "capital_social",
        _count(F.col("atividade_principal")).alias("primary_count"),
        _count(F.col("atividades_secundarias")).alias("secondary_count"),
        _count(F.col("qsa")).alias("partner_count"),
        F.col("simples.optante").alias("simples_optante"),
    )


def parse_brasil_api(responses: DataFrame, mode: str = FAIL) -> DataFrame:
    """Every successful Brasil API answer as a typed record: scalar fields and list sizes."""
    rec = parse_bodies(
        successes_of(responses, BRASIL_API).select("response_id", "data", F.col("cnpj").alias("requested"), "body"),
        BRASIL_API,
        mode,
    )
    return rec.select(
        "response_id",
        "data",
        "requested",
        "cnpj",
        "pais",
        "razao_social",
        "ddd_telefone_1",
        "ddd_telefone_2",
        "data_inicio_atividade",
        "cnae_fiscal",
        "cnae_fiscal_descricao",
        "capital_social",
        "opcao_pelo_simples",
        _count(F.col("qsa")).alias("partner_count"),
        _count(F.col("cnaes_secundarios")).alias("secondary_count"),
        _count(F.col("regime_tributario")).alias("regime_count"),
    )


def _fits(source_col: Column, body: Column) -> Column:
    """True when a JSON-object body fits its source's schema, null for an unknown source."""
    checks = F.when(F.lit(False), F.lit(None).cast("boolean"))
    for source in SOURCE_SCHEMAS:
        corrupt = _parsed(body, source, PERMISSIVE).getField(CORRUPT)
        checks = checks.when(source_col == F.lit(source), corrupt.isNull())
    return checks


def quarantine_unparseable_bodies(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Successful-status answers whose body cannot be read: not_json or type_mismatch.

    With ``keep_body`` the body comes along, for a quarantine table kept for inspection.
    """
    ok_status = responses.where(F.col("status").between(200, 299)).select(
        "response_id", "data", "source", "cnpj", "body"
    )
    reason = (
        F.when(~F.coalesce(is_json_object(F.col("body")), F.lit(False)), F.lit("not_json"))
        .when(~_fits(F.col("source"), F.col("body")), F.lit("type_mismatch"))
    )
    extra = ["body"] if keep_body else []
    flagged = ok_status.select("response_id", "data", "source", "cnpj", reason.alias("reason"), *extra)
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["response_id"])


def body_schema_drift(responses: DataFrame) -> DataFrame:
    """Top-level fields of successful answers that the source's schema does not declare."""
    known = F.lit(None).cast("boolean")
    field = F.col("field")
    for source, schema in SOURCE_SCHEMAS.items():
        known = F.when(F.col("source") == F.lit(source), field.isin(schema.fieldNames())).otherwise(known)
    fields = successes(responses.where(F.col("source").isin(list(SOURCE_SCHEMAS)))).select(
        "source", "response_id", "data", F.explode(F.json_object_keys(F.col("body"))).alias("field")
    )
    return (
        fields.where(~known)
        .groupBy("source", "field")
        .agg(F.count_distinct("response_id").alias("bodies"), F.min("data").alias("first_seen"))
    )


def chosen_records(responses: DataFrame, source: str, mode: str = QUARANTINE) -> DataFrame:
    """Per run date and requested key, the chosen answer of one source read as a typed record.

    Columns: data, requested, response_id, then the record's fields. In quarantine mode a chosen
    body that does not fit its schema gives no record.
    """
    chosen = latest_response_per_key(responses.where(F.col("source") == F.lit(source)))
    return parse_bodies(
        chosen.select("data", F.col("cnpj").alias("requested"), "response_id", "body"), source, mode
    )
