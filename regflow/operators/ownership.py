"""Who owns companies, and what the companies were when their partners joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import start_date
from regflow.operators.reviews import latest_records
from regflow.schemas import BRASIL_API
from regflow.workspace import staged

OWNER = ["nome", "documento"]


def ultimate_owners(responses: DataFrame) -> DataFrame:
    """Every company's owners behind all layers of companies, and the fewest layers up to each."""
    return owners_in(latest_records(responses, BRASIL_API))


def owners_in(brasil_api: DataFrame) -> DataFrame:
    """The ultimate owners in the latest Brasil API records.

    A partner that is itself a company with known partners is looked through; every other partner is
    an ultimate owner. Owners are handed down one layer at a time, and only those new to a company go
    on, so circles of companies end by themselves and the first arrival has the fewest layers. Each
    layer is written to the shared folder, so a lost executor does not repeat earlier ones.
    """
    partners = brasil_api.select(F.col("requested").alias("cnpj"), F.explode("qsa").alias("p"))
    partners = partners.select("cnpj", F.col("p.nome_socio").alias("nome"), F.col("p.cnpj_cpf_do_socio").alias("documento"))
    partners = staged(partners.where("nome != '' and documento != ''").distinct(), "partners")

    companies = partners.select(F.col("cnpj").alias("documento")).distinct()
    owned_by = staged(
        partners.join(companies, "documento", "left_semi").where("cnpj != documento")
        .select("cnpj", F.col("documento").alias("owner")).distinct(),
        "ownership",
    )
    found = newest = staged(partners.join(companies, "documento", "left_anti").select("cnpj", *OWNER, F.lit(1).alias("layers")), "owners")
    while not newest.isEmpty():
        through = newest.withColumnRenamed("cnpj", "owner")
        handed_down = owned_by.join(through, "owner").select("cnpj", *OWNER, (F.col("layers") + 1).alias("layers")).distinct()
        newest = staged(handed_down.join(found, ["cnpj", *OWNER], "left_anti"), "owners")
        found = found.unionByName(newest)
    return found


def company_state_at_partner_entry(responses: DataFrame, versions: DataFrame) -> DataFrame:
    """Each partner of a company with the state the company was in when that partner joined.

    ``versions`` is the version history of all companies. Versions and entries of a company are put in
    one order of dates, where every entry takes the last version before it; nothing is joined by range.
    The state is null when the partner joined before the first version.
    """
    entry = F.col("p.data_entrada_sociedade")
    partners = latest_records(responses, BRASIL_API).select(F.col("requested").alias("cnpj"), F.explode("qsa").alias("p"))
    entries = partners.where(start_date(entry).isNotNull()).select(
        "cnpj",
        entry.alias("at"),
        F.struct(F.col("p.nome_socio").alias("partner"), F.col("p.cnpj_cpf_do_socio").alias("documento")).alias("joined"),
    ).distinct()
    state = F.struct(F.col("valid_from").alias("state_from"), "nome", "cnae_fiscal_descricao", "capital_social")
    events = entries.unionByName(
        versions.select("cnpj", F.col("valid_from").alias("at"), state.alias("state")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("cnpj").orderBy("at", F.col("joined").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    dated = events.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("joined is not null")
    return dated.select("cnpj", "joined.*", F.col("at").alias("data_entrada"), "state.*")
