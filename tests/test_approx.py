import math

import pytest
from pyspark.sql import functions as F

from healthreg.functions.codes import hours
from healthreg.operators.analytics import HOURS_COLUMNS
from healthreg.plans import approx
from tests.oracle import assert_same_bag, sql_rows


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    exact = {(s, p): n for s, p, n in sql_rows(root, approx.EXACT_DISTINCT_PROFESSIONALS_SQL)}
    est = {(r.STATE, r.PERIODO): r.PROFESSIONALS_EST for r in approx.approx_distinct_professionals(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_hours_quantiles_rank_error(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    wa = spark.read.parquet(f"{root}/work_assignments.parquet").where(F.col("CO_CBO").isNotNull())
    total = hours(HOURS_COLUMNS[0]) + hours(HOURS_COLUMNS[1]) + hours(HOURS_COLUMNS[2])
    values = {}
    for r in wa.select("CO_CBO", total.alias("h")).collect():
        values.setdefault(r.CO_CBO, []).append(r.h)
    got = approx.approx_hours_quantiles(spark, root).collect()
    assert {r.CO_CBO for r in got} == set(values)
    for r in got:
        hs = values[r.CO_CBO]
        n = len(hs)
        assert r.ROWS == n
        for q, v in ((0.5, r.P50), (0.9, r.P90)):
            below = sum(h < v for h in hs)
            at_or_below = sum(h <= v for h in hs)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_heavy_hitters_exact(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(approx.heavy_hitter_facilities(spark, root), root, approx.HEAVY_HITTER_FACILITIES_SQL)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = approx.stratified_assignment_sample(spark, sf001)
    b = approx.stratified_assignment_sample(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    wa = spark.read.parquet(f"{sf001}/work_assignments.parquet").where(F.col("CO_PROFISSIONAL_SUS").isNotNull())
    strata = wa.groupBy(F.substring("CO_UNIDADE", 1, 2).alias("STATE")).agg(F.count_distinct("CO_PROFISSIONAL_SUS").alias("n"))
    chosen = a.groupBy("STATE").agg(F.count_distinct("CO_PROFISSIONAL_SUS").alias("k"))
    f = 0.01
    for r in strata.join(chosen, "STATE", "left").collect():
        k = r.k or 0
        assert abs(k - f * r.n) <= 3 * math.sqrt(r.n * f * (1 - f)) + 1
    # every assignment of a chosen professional is kept, in every month
    keys = a.select("STATE", "CO_PROFISSIONAL_SUS").distinct()
    full = wa.withColumn("STATE", F.substring("CO_UNIDADE", 1, 2)).join(keys, ["STATE", "CO_PROFISSIONAL_SUS"], "left_semi")
    assert full.count() == a.count()
    other = approx.stratified_assignment_sample(spark, sf001, seed=7)
    assert other.exceptAll(a).count() > 0


def test_sketches_are_reused_and_mergeable(spark, sf001, scratch):
    from healthreg.operators import approx as ops
    from tests.oracle import sql_rows

    first = {(r.STATE, r.PERIODO): r.PROFESSIONALS_EST for r in approx.approx_distinct_professionals(spark, sf001, out=scratch).collect()}
    again = {(r.STATE, r.PERIODO): r.PROFESSIONALS_EST for r in approx.approx_distinct_professionals(spark, sf001, out=scratch).collect()}
    assert first == again
    # sketches of all months union into a history-wide estimate per state
    sketches = spark.read.parquet(scratch + "/sketches")
    merged = sketches.groupBy("STATE").agg(F.hll_sketch_estimate(F.hll_union_agg("SKETCH")).alias("EST"))
    exact = dict(sql_rows(sf001, "SELECT substr(CO_UNIDADE, 1, 2), count(DISTINCT CO_PROFISSIONAL_SUS) FROM work_assignments "
                                 "WHERE CO_UNIDADE IS NOT NULL AND CO_PROFISSIONAL_SUS IS NOT NULL GROUP BY 1"))
    assert all(abs(r.EST - exact[r.STATE]) <= 0.05 * exact[r.STATE] for r in merged.collect())
    assert ops.SKETCH_LG_K >= 12


def test_months_older_than_the_stored_sketches_are_added(spark, sf001, scratch):
    wa = spark.read.parquet(f"{sf001}/work_assignments.parquet")
    months = sorted(r[0] for r in wa.select("PERIODO").distinct().collect())
    late = (F.col("PERIODO") < months[len(months) // 2]) | (F.col("CO_PROFISSIONAL_SUS") < "5")
    wa.where(~late).write.parquet(f"{scratch}/part/work_assignments.parquet")
    approx.approx_distinct_professionals(spark, f"{scratch}/part", out=f"{scratch}/a").collect()
    later = approx.approx_distinct_professionals(spark, sf001, out=f"{scratch}/a").collect()
    whole = approx.approx_distinct_professionals(spark, sf001, out=f"{scratch}/b").collect()
    assert sorted(later) == sorted(whole)
