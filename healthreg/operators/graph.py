"""The shared-staff network of one month, kept as a bipartite edge list.

Two facilities are linked when a professional works at both. Listing the
facility pairs of every professional would grow with the square of the
busiest professional's facilities, so nothing here materialises them:
components and PageRank iterate over (facility, professional) edges with
joins and aggregations, and similar facilities are found by a prefix filter
followed by an exact check of the candidate pairs only.

Iterative loops cut their lineage with ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthreg.session import checkpoint_root


def staff_edges(assignments: DataFrame) -> DataFrame:
    """Distinct (CO_UNIDADE, CO_PROFISSIONAL_SUS) edges, both non-NULL."""
    return assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull()).select(
        "CO_UNIDADE", "CO_PROFISSIONAL_SUS"
    ).distinct()


def components(edges: DataFrame, node: str = "CO_UNIDADE", via: str = "CO_PROFISSIONAL_SUS") -> DataFrame:
    """Connected components of the facility graph: every facility labelled
    with the smallest facility code reachable from it.

    Min-label propagation through the professionals, with a pointer-jumping
    step (a facility adopts its label's label) that shortens long chains,
    repeated until no label changes. ``node`` and ``via`` name the two sides
    of any other bipartite edge list (nodes linked through shared values).
    """
    checkpoint_root(edges.sparkSession)
    # Edges partitioned by the linking side: its groups are small, so tasks
    # stay even however many links one node has. No partition count is
    # fixed, so AQE sizes the partitions from the data.
    e = edges.select(F.col(node).alias("CO_UNIDADE"), F.col(via).alias("CO_PROFISSIONAL_SUS")).repartition(
        "CO_PROFISSIONAL_SUS"
    ).checkpoint()
    labels = e.select("CO_UNIDADE").distinct().withColumn("L", F.col("CO_UNIDADE")).checkpoint()
    by_via = Window.partitionBy("CO_PROFISSIONAL_SUS")
    while True:
        # smallest label among the nodes sharing each linking value
        spread = e.join(labels, "CO_UNIDADE").withColumn("PL", F.min("L").over(by_via)).groupBy("CO_UNIDADE").agg(
            F.min("PL").alias("L2")
        )
        step = labels.join(spread, "CO_UNIDADE", "left").select(
            "CO_UNIDADE", F.least("L", F.coalesce("L2", "L")).alias("L")
        )
        hop = step.select(F.col("CO_UNIDADE").alias("H"), F.col("L").alias("HL"))
        jumped = step.join(hop, step["L"] == hop["H"], "left").select(
            "CO_UNIDADE", F.least("L", F.coalesce("HL", "L")).alias("L")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("L", "OLD"), "CO_UNIDADE").where(F.col("L") != F.col("OLD")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("L").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    return labels.join(sizes, "L").select(F.col("CO_UNIDADE").alias(node), F.col("L").alias("COMPONENT"), "COMPONENT_SIZE")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, check_every: int = 5) -> DataFrame:
    """Weighted PageRank of the facility graph, w(a, b) = professionals
    shared by a and b, without forming the pairs.

    With S(a) the staff of a, F(x) the facilities of x and W(a) = sum over
    x in S(a) of (|F(x)| - 1), the update
    SCORE(a) = (1 - d)/N + d * sum_b SCORE(b) w(b, a) / W(b)
    equals (1 - d)/N + d * (sum over x in S(a) of T(x) - |S(a)| SCORE(a)/W(a))
    with T(x) = sum over b in F(x) of SCORE(b)/W(b). Professionals at one
    facility contribute nothing and are left out.

    The weights are symmetric, so the walk is reversible and the update's
    linear part has a real spectrum inside [-d, d]. Chebyshev semi-iteration
    over that interval reaches the same fixed point at a rate near 0.56 per
    round instead of d; rounds stop when the largest relative change is
    below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    deg = edges.groupBy("CO_PROFISSIONAL_SUS").agg(F.count(F.lit(1)).alias("DEG")).where(F.col("DEG") >= 2)
    # Edges live partitioned by professional: a professional's facilities are
    # few, so partitions stay even however large one facility is.
    e = edges.join(deg, "CO_PROFISSIONAL_SUS").select("CO_UNIDADE", "CO_PROFISSIONAL_SUS").repartition("CO_PROFISSIONAL_SUS").checkpoint()
    nodes = e.groupBy("CO_UNIDADE").agg(F.count(F.lit(1)).alias("K"))
    w = e.join(deg, "CO_PROFISSIONAL_SUS").groupBy("CO_UNIDADE").agg(F.sum(F.col("DEG") - 1).alias("W"))
    nodes = nodes.join(w, "CO_UNIDADE").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("CO_UNIDADE", F.lit(0.0).alias("SCORE")).limit(0)
    total_w = nodes.agg(F.sum("W")).first()[0]
    base = (1.0 - damping) / n
    start = F.lit(base) + F.lit(damping) * F.col("W") / F.lit(float(total_w))
    state = nodes.select("CO_UNIDADE", "W", "K", start.alias("PREV"), start.alias("S")).checkpoint()
    by_prof = Window.partitionBy("CO_PROFISSIONAL_SUS")

    def update(st: DataFrame) -> DataFrame:
        r = st.select("CO_UNIDADE", (F.col("S") / F.col("W")).alias("R"))
        t = e.join(r, "CO_UNIDADE").withColumn("T", F.sum("R").over(by_prof))
        a = t.groupBy("CO_UNIDADE").agg(F.sum("T").alias("A"))
        return st.join(a, "CO_UNIDADE").withColumn(
            "FX", F.lit(base) + F.lit(damping) * (F.col("A") - F.col("K") * F.col("S") / F.col("W"))
        )

    rho2 = damping * damping
    omega = 1.0
    k = 0
    while True:
        k += 1
        omega = 1.0 if k == 1 else (2.0 / (2.0 - rho2) if k == 2 else 1.0 / (1.0 - rho2 * omega / 4.0))
        # The state (one row per facility) is written every round: each round
        # reads it twice, so an unwritten chain of rounds would grow
        # exponentially in plan size.
        state = update(state).select(
            "CO_UNIDADE", "W", "K", F.col("S").alias("PREV"), (F.lit(omega) * (F.col("FX") - F.col("PREV")) + F.col("PREV")).alias("S")
        ).checkpoint()
        if k % check_every == 0:
            delta = state.agg(F.max(F.abs(F.col("S") - F.col("PREV")) / F.col("S"))).first()[0]
            if delta < tol:
                break
    return state.select("CO_UNIDADE", F.col("S").alias("SCORE"))


def similar_pairs(edges: DataFrame, min_staff: int = 5, threshold: float = 0.5) -> DataFrame:
    """Facility pairs whose staff sets have Jaccard similarity at least
    ``threshold``, each with its exact similarity.

    Candidates come from a prefix filter, which misses no pair: when every
    staff set is ordered by the number of facilities its members work at, two
    similar sets share one of their first ``n - ceil(threshold * n) + 1``
    members. These work at few facilities, so they give few pairs. Pairs of too
    different sizes are ruled out, the others are compared in full.
    """
    checkpoint_root(edges.sparkSession)
    sizes = edges.groupBy("CO_UNIDADE").agg(F.count(F.lit(1)).alias("N")).where(F.col("N") >= min_staff)
    e = edges.join(sizes, "CO_UNIDADE").checkpoint()
    places = e.groupBy("CO_PROFISSIONAL_SUS").agg(F.count(F.lit(1)).alias("PLACES"))
    order = Window.partitionBy("CO_UNIDADE").orderBy("PLACES", "CO_PROFISSIONAL_SUS")
    first = e.join(places, "CO_PROFISSIONAL_SUS").withColumn("POSITION", F.row_number().over(order)).where(
        F.col("POSITION") <= F.col("N") - F.ceil(F.col("N") * F.lit(threshold) - F.lit(1e-9)) + 1
    ).where("PLACES > 1")
    left = first.select(F.col("CO_UNIDADE").alias("UNIDADE_A"), "CO_PROFISSIONAL_SUS", F.col("N").alias("NA"))
    right = first.select(F.col("CO_UNIDADE").alias("UNIDADE_B"), "CO_PROFISSIONAL_SUS", F.col("N").alias("NB"))
    fitting = F.least("NA", "NB") / F.greatest("NA", "NB") >= F.lit(threshold)
    cand = left.join(right, "CO_PROFISSIONAL_SUS").where((F.col("UNIDADE_A") < F.col("UNIDADE_B")) & fitting).select(
        "UNIDADE_A", "UNIDADE_B", "NA", "NB"
    ).distinct()
    ea = e.select(F.col("CO_UNIDADE").alias("UNIDADE_A"), "CO_PROFISSIONAL_SUS")
    eb = e.select(F.col("CO_UNIDADE").alias("UNIDADE_B"), "CO_PROFISSIONAL_SUS")
    shared = cand.join(ea, "UNIDADE_A").join(eb, ["UNIDADE_B", "CO_PROFISSIONAL_SUS"]).groupBy("UNIDADE_A", "UNIDADE_B", "NA", "NB").agg(
        F.count(F.lit(1)).alias("I")
    )
    return shared.select(
        "UNIDADE_A", "UNIDADE_B", (F.col("I") / (F.col("NA") + F.col("NB") - F.col("I"))).alias("JACCARD_EST")
    ).where(F.col("JACCARD_EST") >= F.lit(threshold))
