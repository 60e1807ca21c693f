"""Regions of municipalities that share their professionals.

Municipalities are nodes, and the people who work in two of them in one month
are the links between. Regions come from raising the modularity of the grouping
in rounds: many municipalities move at once, but only moves that cannot spoil
each other. Then whole regions merge by the same step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthreg.sinks.tables import stage

# Rounds end when all moves of one together raise the modularity by less.
LEAST_GAIN = 5e-5


def shared_professionals(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(municipalities, links). A link (A, B, W), held in both directions, counts
    the distinct pairs of month and professional with rows in both.

    Months and professionals with the same municipalities are counted first, so
    that each set of municipalities is taken apart once.
    """
    rows = assignments.where("CO_UNIDADE is not null and CO_PROFISSIONAL_SUS is not null").select(
        "PERIODO", "CO_PROFISSIONAL_SUS", F.substring("CO_UNIDADE", 1, 6).alias("M")
    )
    sets = rows.groupBy("PERIODO", "CO_PROFISSIONAL_SUS").agg(F.sort_array(F.collect_set("M")).alias("MS"))
    sets = sets.where(F.size("MS") > 1).groupBy("MS").agg(F.count(F.lit(1)).alias("N"))
    # Each municipality of a set meets those after it only.
    ends = sets.select("N", "MS", F.posexplode("MS").alias("I", "A")).select(
        "N", "A", F.explode(F.slice("MS", F.col("I") + 2, F.size("MS"))).alias("B")
    )
    half = ends.groupBy("A", "B").agg(F.sum("N").alias("W"))
    return rows.select(F.col("M").alias("NODE")).distinct(), half.union(half.select("B", "A", "W"))


def _moves(nodes: DataFrame, links: DataFrame, total: float, label: str) -> DataFrame:
    """(NODE, TARGET, GAIN) for moves of nodes (NODE, S, REGION) to other regions
    that together raise the modularity by the sum of GAIN or more.

    A region takes part as the source or as the target of moves, whichever its
    best move makes it. Two moves that share a region cost each other at most the
    product of their sizes, which is taken off the gain of the later one. The best
    move of all is always among those made.
    """
    square = 2.0 * total * total
    sizes = nodes.groupBy("REGION").agg(F.sum("S").alias("SIZE"))
    near = links.join(nodes.select(F.col("NODE").alias("B"), F.col("REGION").alias("TARGET")), "B").groupBy(
        F.col("A").alias("NODE"), "TARGET"
    ).agg(F.sum("W").alias("L"))
    at_home = F.max(F.when(F.col("TARGET") == F.col("REGION"), F.col("L"))).over(Window.partitionBy("NODE"))
    held = near.join(nodes, "NODE").withColumn("HOME", F.coalesce(at_home, F.lit(0)))
    held = held.join(sizes, "REGION").join(sizes.select(F.col("REGION").alias("TARGET"), F.col("SIZE").alias("THERE")), "TARGET")
    # A region of its own, named by ``label``, is open to every node that has company.
    alone = F.struct(F.concat(F.lit(label), "NODE").alias("TARGET"), F.lit(0).cast("long").alias("L"), F.lit(0).cast("long").alias("THERE"))
    other = F.struct("TARGET", "L", "THERE")
    options = held.select("NODE", "S", "REGION", "HOME", "SIZE", F.explode(F.array(other, alone)).alias("o")).select("*", "o.*").where(
        "TARGET != REGION and not (THERE = 0 and SIZE = S)"
    )
    gain = (F.col("L") - F.col("HOME")) / F.lit(total) - F.col("S") * (F.col("THERE") - F.col("SIZE") + F.col("S")) / F.lit(square)
    order = F.struct(gain.alias("GAIN"), (-F.col("S")).alias("LIGHT"), "NODE", "TARGET")
    best = options.groupBy("NODE", "S", "REGION").agg(F.max(order).alias("M")).where("M.GAIN > 0")
    touched = best.select(F.explode(F.array("REGION", "M.TARGET")).alias("R"), "M").groupBy("R").agg(F.max("M").alias("M"))
    roles = touched.select("R", (F.col("M.TARGET") == F.col("R")).alias("TAKES"))
    fitting = best.withColumn("TARGET", F.col("M.TARGET")).join(
        roles.where("not TAKES").select(F.col("R").alias("REGION")), "REGION", "left_semi"
    ).join(roles.where("TAKES").select(F.col("R").alias("TARGET")), "TARGET", "left_semi")

    def earlier(region: str):
        return F.coalesce(F.sum("S").over(Window.partitionBy(region).orderBy(F.desc("M")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    left = F.col("M.GAIN") - F.col("S") * (earlier("REGION") + earlier("TARGET")) / F.lit(square)
    return fitting.select("NODE", "TARGET", left.alias("GAIN")).where("GAIN > 0")


def _settle(nodes: DataFrame, links: DataFrame, total: float, least_gain: float) -> tuple[DataFrame, int]:
    """Move nodes until a round gains less than ``least_gain``; also the number
    of rounds that changed anything."""
    rounds = 0
    while True:
        # New regions get longer names than municipalities have, others each round.
        moves = _moves(nodes, links, total, f"region {rounds} ")
        # Written tables have a known size, so that the joins of the next round need no shuffle where it is small.
        moved = stage(
            nodes.join(moves, "NODE", "left").select("NODE", "S", F.coalesce("TARGET", "REGION").alias("REGION"), "GAIN"), "labour-regions"
        )
        if (moved.agg(F.sum("GAIN")).first()[0] or 0.0) < least_gain:
            return nodes, rounds
        rounds += 1
        nodes = moved.drop("GAIN")


def _renamed(nodes: DataFrame) -> DataFrame:
    """Regions named for their smallest municipality."""
    names = nodes.groupBy("REGION").agg(F.min("NODE").alias("NAME"))
    return stage(nodes.join(names, "REGION").select("NODE", "S", F.col("NAME").alias("REGION")), "labour-regions")


def labour_regions(assignments: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """One row per municipality: what it shares with others and its region.

    No single move of a municipality and no merger of two regions raises the
    modularity of the result by ``least_gain`` or more.
    """
    places, links = shared_professionals(assignments)
    links = stage(links, "labour-links")
    shared = links.groupBy(F.col("A").alias("NODE")).agg(F.sum("W").alias("S"))
    everyone = places.join(shared, "NODE", "left").select("NODE", F.coalesce("S", F.lit(0)).alias("S"), F.col("NODE").alias("REGION"))
    everyone = stage(everyone, "labour-regions")
    nodes = everyone.where("S > 0")
    total = (nodes.agg(F.sum("S")).first()[0] or 0) / 2
    while total:
        nodes, _ = _settle(nodes, links, total, least_gain)
        nodes = _renamed(nodes)
        regions = nodes.groupBy(F.col("REGION").alias("NODE")).agg(F.sum("S").alias("S")).withColumn("REGION", F.col("NODE"))
        home = nodes.select("NODE", "REGION")
        between = stage(links.join(home.toDF("A", "RA"), "A").join(home.toDF("B", "RB"), "B").where("RA != RB").groupBy(
            F.col("RA").alias("A"), F.col("RB").alias("B")
        ).agg(F.sum("W").alias("W")), "labour-links")
        merged, rounds = _settle(stage(regions, "labour-regions"), between, total, least_gain)
        if not rounds:
            break
        nodes = _renamed(nodes.join(merged.select(F.col("NODE").alias("REGION"), F.col("REGION").alias("INTO")), "REGION").select(
            "NODE", "S", F.col("INTO").alias("REGION")
        ))
    return nodes.union(everyone.where("S = 0")).select(F.col("NODE").alias("CO_MUNICIPIO"), F.col("S").alias("SHARED"), "REGION")
