"""Canonical names and name-based code repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthreg.functions.names import name_key
from healthreg.operators.skew import gathered


def canonical_names(professionals: DataFrame) -> DataFrame:
    """One row per professional code: the normal form used in most listing
    rows (ties: smallest), the raw spellings seen and the months listed."""
    listed = professionals.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).select("CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL", "PERIODO")
    p = gathered(listed, "CO_PROFISSIONAL_SUS")
    stats = p.groupBy("CO_PROFISSIONAL_SUS").agg(
        F.count_distinct("NO_PROFISSIONAL").cast("int").alias("N_SPELLINGS"),
        F.count_distinct("PERIODO").cast("int").alias("N_MONTHS"),
        F.min("PERIODO").alias("FIRST_PERIOD"),
        F.max("PERIODO").alias("LAST_PERIOD"),
    )
    keyed = p.select("CO_PROFISSIONAL_SUS", name_key("NO_PROFISSIONAL").alias("K")).where(F.col("K").isNotNull())
    counts = keyed.groupBy("CO_PROFISSIONAL_SUS", "K").agg(F.count(F.lit(1)).alias("N"))
    best = counts.groupBy("CO_PROFISSIONAL_SUS").agg(F.min_by("K", F.struct(-F.col("N"), F.col("K"))).alias("NAME"))
    return stats.join(best, "CO_PROFISSIONAL_SUS", "left").select(
        "CO_PROFISSIONAL_SUS", "NAME", "N_SPELLINGS", "N_MONTHS", "FIRST_PERIOD", "LAST_PERIOD"
    )


def repair_population_codes(population: DataFrame, municipalities: DataFrame, prefix: str = "35") -> DataFrame:
    """Fill '#N/A' municipality codes by matching names (accents, case and
    spacing ignored) against the state's municipalities: one candidate code
    matches, none leaves it unmatched, several make it ambiguous."""
    cand = municipalities.where(F.col("CO_MUNICIPIO").startswith(prefix)).select(
        name_key("NO_MUNICIPIO").alias("K"), "CO_MUNICIPIO"
    ).where(F.col("K").isNotNull()).distinct()
    by_key = cand.groupBy("K").agg(F.count(F.lit(1)).alias("n"), F.min("CO_MUNICIPIO").alias("code"))
    missing = F.col("co_municipio").eqNullSafe(F.lit("#N/A"))
    rows = population.withColumn("K", F.when(missing, name_key("no_municipio")))
    j = rows.join(by_key, "K", "left")
    status = (
        F.when(~missing, F.lit("original"))
        .when(F.col("n").isNull(), F.lit("unmatched"))
        .when(F.col("n") == 1, F.lit("matched"))
        .otherwise(F.lit("ambiguous"))
    )
    code = F.when(~missing, F.col("co_municipio")).when(F.col("n") == 1, F.col("code"))
    return j.select(code.alias("co_municipio"), "no_municipio", "populacao", status.alias("MATCH_STATUS"))
