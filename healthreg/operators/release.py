"""Publishing the workforce: open figures that identify nobody, and the
smallest change that brings a served table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthreg.operators.skew import aggregate_for_join
from healthreg.sinks.tables import stage

TRIPLE = ("CO_PROFISSIONAL_SUS", "MUNICIPALITY", "CO_CBO")


def _level(triples: DataFrame, level: int) -> DataFrame:
    """The triples with the group that each belongs to at a level."""
    municipality = F.col("MUNICIPALITY") if level < 4 else F.lit(None).cast("string")
    occupation = {1: F.col("CO_CBO"), 2: F.substring("CO_CBO", 1, 4)}.get(level, F.lit(None).cast("string"))
    state = F.substring("MUNICIPALITY", 1, 2)
    # one text for the group, as joins drop NULLs; its parts have fixed places
    group = F.concat_ws("\u0000", state, F.coalesce(municipality, F.lit("")), F.coalesce(occupation, F.lit("")))
    return triples.select(*TRIPLE, group.alias("GROUP"), F.struct(state.alias("STATE"), municipality.alias("MUNICIPALITY"), occupation.alias("OCCUPATION")).alias("NAMES"))


def generalise(assignments: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """(published groups, withheld triples) of one month's assignments.

    Triples of professional, municipality and occupation are grouped by ever
    fewer details: occupation, its first four characters, municipality, state.
    Groups of at least ``k`` professionals are published, and only what is left
    goes on to the next level, so each triple counts in one group at most.
    """
    left = assignments.select("CO_PROFISSIONAL_SUS", F.substring("CO_UNIDADE", 1, 6).alias("MUNICIPALITY"), "CO_CBO").dropna().distinct()
    published = None
    for level in (1, 2, 3, 4):
        grouped = stage(_level(left, level), f"release-{level}")
        sizes = aggregate_for_join(grouped, "GROUP", F.count_distinct("CO_PROFISSIONAL_SUS").alias("PROFESSIONALS"), F.first("NAMES").alias("NAMES"))
        sizes = stage(sizes, f"release-groups-{level}")
        groups = sizes.where(F.col("PROFESSIONALS") >= k).select(F.lit(level).alias("LEVEL"), "NAMES.*", "PROFESSIONALS")
        published = groups if published is None else published.unionByName(groups)
        left = grouped.join(sizes.where(F.col("PROFESSIONALS") < k).select("GROUP"), "GROUP").select(*TRIPLE)
    return published, left


def bag_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """The fewest row inserts and deletes that turn the bag ``old`` into ``new``.

    One row per combination of values that both hold unequally often, with
    ``CHANGE`` and ``COPIES``. Both sides are counted in one aggregation, so a
    row travels once, and NULL equals NULL."""
    both = new.withColumn("_n", F.lit(1)).unionByName(old.select(new.columns).withColumn("_n", F.lit(-1)))
    change = F.when(F.col("_n") > 0, "insert").otherwise("delete")
    differing = both.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return differing.select(*new.columns, change.alias("CHANGE"), F.abs("_n").alias("COPIES"))


def apply_difference(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The bag ``stored`` after ``changes``; deleting a row that it lacks fails."""
    columns = [c for c in changes.columns if c not in ("CHANGE", "COPIES")]
    signed = changes.select(*columns, F.when(F.col("CHANGE") == "insert", F.col("COPIES")).otherwise(-F.col("COPIES")).alias("_n"))
    left = stored.select(*columns, F.lit(1).cast("long").alias("_n")).unionByName(signed).groupBy(*columns).agg(F.sum("_n").alias("_n"))
    copies = F.when(F.col("_n") < 0, F.raise_error(F.lit("the changes delete rows that the table does not hold"))).otherwise(F.col("_n"))
    return left.select(*columns, F.explode(F.array_repeat(F.lit(True), copies.cast("int"))).alias("_copy")).drop("_copy")
