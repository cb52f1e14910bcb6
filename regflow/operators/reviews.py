"""Reviews of what the registries say about companies: partners, groups, activities, tax and differences.

Most take every company's latest successful answer over all run dates; a body that does not fit its
schema gives no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import normalize_company_key, strip_spaces
from regflow.operators.components import connected_components
from regflow.schemas import BRASIL_API, RECEITA, SOURCE_SCHEMAS
from regflow.sources.landing import successes
from regflow.sources.registry import CORRUPT, PERMISSIVE, chosen_records, parse_bodies
from regflow.workspace import staged

PARTNER = "struct<nome:string,documento:string,qualificacao:string,data_entrada:string,listed_by:string>"


def latest_records(responses: DataFrame, source: str) -> DataFrame:
    """One typed record per requested key: its latest success in a registry, whatever the run date.

    Bodies are read before the latest is chosen, so only the fields in use are moved, not whole bodies.
    """
    answers = successes(responses.where(F.col("source") == source)).select(
        F.col("cnpj").alias("requested"), "requested_at", "response_id", "body"
    )
    records = parse_bodies(answers, source, PERMISSIVE).withColumn("fits", F.col(CORRUPT).isNull())
    latest_first = Window.partitionBy("requested").orderBy(F.desc("requested_at"), F.desc("response_id"))
    latest = records.withColumn("place", F.row_number().over(latest_first)).where("place = 1 and fits")
    return latest.select("requested", *SOURCE_SCHEMAS[source].fieldNames())


def company_partners(responses: DataFrame) -> DataFrame:
    """The partners of every company and run date, and which registry lists them.

    Brasil API entries carry document and entry date; a Receita entry is added only for a name that
    Brasil API lacks.
    """

    def named(partners: str, name: str, *fields: tuple[str, str]) -> Column:
        rows = F.filter(partners, lambda p: p[name].isNotNull())
        return F.coalesce(F.array_distinct(F.transform(rows, lambda p: F.struct(*[p[f].alias(n) for n, f in fields]))), F.array())

    receita = chosen_records(responses, RECEITA).select(
        "data", "requested", named("qsa", "nome", ("nome", "nome"), ("qualificacao", "qual")).alias("receita")
    )
    brasil_api = chosen_records(responses, BRASIL_API).select(
        "data",
        "requested",
        named(
            "qsa", "nome_socio", ("nome", "nome_socio"), ("documento", "cnpj_cpf_do_socio"),
            ("qualificacao", "qualificacao_socio"), ("data_entrada", "data_entrada_sociedade"),
        ).alias("brasil_api"),
    )
    both = receita.join(brasil_api, ["data", "requested"], "full")

    def names(column: str) -> Column:
        return F.coalesce(F.transform(column, lambda p: p["nome"]), F.array().cast("array<string>"))

    both = both.select("*", names("receita").alias("in_receita"), names("brasil_api").alias("in_brasil_api"))
    nothing = F.lit(None).cast("string")
    detailed = F.transform(
        "brasil_api",
        lambda p: F.struct(
            p["nome"], p["documento"], p["qualificacao"], p["data_entrada"],
            F.when(F.array_contains("in_receita", p["nome"]), "both").otherwise(BRASIL_API),
        ).cast(PARTNER),
    )
    plain = F.transform(
        F.filter("receita", lambda p: ~F.array_contains("in_brasil_api", p["nome"])),
        lambda p: F.struct(p["nome"], nothing, p["qualificacao"], nothing, F.lit(RECEITA)).cast(PARTNER),
    )
    none = F.array().cast(f"array<{PARTNER}>")
    partners = F.concat(F.coalesce(detailed, none), F.coalesce(plain, none))
    return both.select("data", F.col("requested").alias("cnpj"), F.inline(partners)).select(
        "cnpj", "nome", "documento", "qualificacao", "data_entrada", "listed_by", F.col("data").alias("data_processamento")
    )


def company_groups(responses: DataFrame) -> DataFrame:
    """Groups of companies tied by common partners or by owning one another, over any number of steps."""
    return groups_in(staged(latest_records(responses, BRASIL_API).select("requested", "qsa"), "partner-lists"))


def groups_in(brasil_api: DataFrame) -> DataFrame:
    """The company groups in the latest Brasil API records, which are read several times.

    Companies and partners are the nodes of one graph, so a partner of very many companies costs one
    link for each. Company nodes sort before partner nodes, which makes each group's root a company.
    """
    records = brasil_api.select(F.col("requested").alias("cnpj"), "qsa")
    partners = records.select("cnpj", F.explode("qsa").alias("p")).select(
        "cnpj", F.col("p.nome_socio").alias("name"), F.col("p.cnpj_cpf_do_socio").alias("document")
    )
    company = F.concat(F.lit("c"), "cnpj")
    shared = partners.where("name != '' and document != ''").select(
        company.alias("a"), F.concat(F.lit("p"), F.length("name").cast("string"), F.lit(":"), "name", "document").alias("b")
    )
    owners = partners.select(company.alias("a"), F.col("document").alias("owner")).join(
        records.select(F.col("cnpj").alias("owner")), "owner"
    )
    roots = connected_components(shared.unionByName(owners.select("a", F.concat(F.lit("c"), "owner").alias("b"))))
    grouped = records.select("cnpj", company.alias("node")).join(roots, "node", "left").select(
        "cnpj", F.substring(F.coalesce("root", "node"), 2, 1 << 30).alias("group_cnpj")
    )
    sizes = grouped.groupBy("group_cnpj").agg(F.count("*").alias("companies"))
    return grouped.join(sizes, "group_cnpj").select("cnpj", "group_cnpj", "companies")


def secondary_activity_codes(responses: DataFrame) -> DataFrame:
    """Every secondary activity code of each company, and which registry lists it."""
    return activity_codes_in(latest_records(responses, RECEITA), latest_records(responses, BRASIL_API))


def activity_codes_in(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """The secondary activity codes in the latest records of both registries."""
    digits = normalize_company_key(F.col("code"))
    receita = receita.select("requested", F.explode("atividades_secundarias.code").alias("code"))
    receita = receita.where(digits.rlike(r"^[0-9]{1,18}\z")).select("requested", F.expr("true").alias("r"), digits.try_cast("long").alias("codigo"))
    brasil_api = brasil_api.select(
        "requested", F.expr("false").alias("r"), F.explode("cnaes_secundarios.codigo").alias("codigo")
    )
    listed = receita.unionByName(brasil_api).where("codigo != 0")
    return listed.groupBy(F.col("requested").alias("cnpj"), "codigo").agg(
        F.bool_or("r").alias("in_receita"), F.bool_or(~F.col("r")).alias("in_brasil_api")
    )


def tax_regimes(responses: DataFrame) -> DataFrame:
    """The tax regimes of each company by year; a year with several different entries keeps them all."""
    regimes = F.filter("regime_tributario", lambda x: x.isNotNull())
    records = latest_records(responses, BRASIL_API)
    return records.select(F.col("requested").alias("cnpj"), F.inline(F.array_distinct(regimes)))


def reconcile_registries(responses: DataFrame) -> DataFrame:
    """Companies whose name or share capital differs between the registries."""
    return differences_between(latest_records(responses, RECEITA), latest_records(responses, BRASIL_API))


def differences_between(receita: DataFrame, brasil_api: DataFrame) -> DataFrame:
    """The differences between the latest records of both registries."""
    receita = receita.select("requested", "nome", F.col("capital_social").alias("capital_receita"))
    brasil_api = brasil_api.select(
        "requested", "razao_social", F.col("capital_social").alias("capital_brasil_api")
    )

    def plain(name: str) -> Column:
        return strip_spaces(F.upper(name))

    # Compared as text, so that neither long numbers nor cents are rounded.
    text = F.col("capital_receita")
    whole = F.regexp_extract(text, r"^0*([0-9]+?)(?:\.0*)?\z", 1)
    capital = text.rlike(r"^[0-9]+(\.[0-9]+)?\z") & (whole != F.col("capital_brasil_api").cast("string"))
    compared = receita.join(brasil_api, "requested").select(
        F.col("requested").alias("cnpj"),
        "nome",
        "razao_social",
        F.coalesce(plain("nome") != plain("razao_social"), F.lit(False)).alias("name_differs"),
        "capital_receita",
        "capital_brasil_api",
        F.coalesce(capital, F.lit(False)).alias("capital_differs"),
    )
    return compared.where("name_differs or capital_differs")


def company_dossier(
    current: DataFrame, versions: DataFrame, groups: DataFrame, owners: DataFrame, activity_codes: DataFrame, differences: DataFrame
) -> DataFrame:
    """One row for every company that occurs in any of the given results, with what each says of it.

    Every result is first reduced to one row per company, and all are then brought together in a single
    aggregation instead of five joins.
    """
    state = ["data_processamento", "nome", "pais", "cnae_fiscal_descricao", "capital_social"]

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cnpj").agg(F.count("*").alias(name))

    parts = current.select("cnpj", *state)
    for part in (
        counted(versions, "versions"),
        groups.select("cnpj", "group_cnpj", F.col("companies").alias("group_companies")),
        counted(owners, "owners"),
        counted(activity_codes, "secondary_activities"),
        differences.select("cnpj", F.expr("true").alias("registries_differ")),
    ):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = ("versions", "owners", "secondary_activities")
    together = parts.where("cnpj is not null").groupBy("cnpj").agg(*[F.max(c).alias(c) for c in parts.columns if c != "cnpj"])
    return together.fillna(0, list(counts)).fillna(False, ["registries_differ"]).select(
        "cnpj", *state, "versions", "group_cnpj", "group_companies", "owners", "secondary_activities", "registries_differ"
    )
