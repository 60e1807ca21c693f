import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from healthreg.operators import analytics as an
from healthreg.operators import release as ops
from healthreg.plans import analytics, models, release
from healthreg.sinks.versions import read_version
from healthreg.sources.tables import read_table
from tests.oracle import assert_same_bag, duck, spark_rows

ROOTS = pytest.mark.parametrize("root_name", ["sf001", "odd"])


@ROOTS
def test_revisions_match_counts_made_anew_for_each_month(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(analytics.headcount_revision_triangle(spark, root), root, analytics.HEADCOUNT_REVISION_TRIANGLE_SQL)


@ROOTS
def test_release_matches_sql_and_reports_what_it_withholds(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    got = release.anonymised_workforce_release(spark, root, out=scratch)
    assert_same_bag(got, root, release.ANONYMISED_WORKFORCE_RELEASE_SQL)
    assert read_version(spark, scratch + "/withheld", spark.createDataFrame([], "PERIODO string, TRIPLES long").schema).count() == 1


def test_triples_of_small_groups_move_up_once(spark):
    # made-up assignments: occupation 225125 has five people, 225130 and 225142
    # have two and three, and one person works alone in another municipality
    people = [("225125", i) for i in range(5)] + [("225130", i) for i in (5, 6)] + [("225142", i) for i in (7, 8, 9)]
    rows = [(f"P{i}", "3500010000001", occupation) for occupation, i in people] + [("P0", "3500029", "1"), (None, "35", "1")]
    published, withheld = ops.generalise(spark.createDataFrame(2 * rows, "CO_PROFISSIONAL_SUS string, CO_UNIDADE string, CO_CBO string"), 5)
    assert sorted(map(tuple, published.collect())) == [(1, "35", "350001", "225125", 5), (2, "35", "350001", "2251", 5)]
    assert [tuple(r) for r in withheld.collect()] == [("P0", "350002", "1")]


@ROOTS
def test_changes_turn_one_month_into_the_next(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    last = duck(root).execute("SELECT max(PERIODO) FROM work_assignments").fetchone()[0]
    release.serving_table_delta(spark, root, release.month_before(last), out=scratch)
    changes = release.serving_table_delta(spark, root, last, out=scratch)
    assert_same_bag(changes, root, release.SERVING_TABLE_DELTA_SQL)
    served = spark_rows(read_version(spark, scratch + "/workforce", release.WORKFORCE_SCHEMA))
    assert served == spark_rows(release.curated_workforce(spark, root, last).drop("DATA_INGESTAO"))


def test_changes_that_do_not_fit_the_table_are_refused(spark):
    old, new = (spark.createDataFrame(rows, "a string, b int") for rows in ([("x", None), ("x", None), ("y", 1)], [("x", None), ("z", 1)]))
    changes = ops.bag_difference(old, new)
    assert sorted(map(tuple, changes.collect()), key=str) == [("x", None, "delete", 1), ("y", 1, "delete", 1), ("z", 1, "insert", 1)]
    assert spark_rows(ops.apply_difference(old, changes)) == spark_rows(new)
    with pytest.raises(Exception, match="does not hold"):
        ops.apply_difference(new, changes).collect()


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_bundles_equal_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = duck(root).execute(
        "SELECT DISTINCT CO_UNIDADE, CO_SERVICO FROM facility_services WHERE PERIODO = (SELECT max(PERIODO) FROM facility_services)"
        " AND CO_UNIDADE IS NOT NULL AND CO_SERVICO IS NOT NULL"
    ).fetchall()
    offered = defaultdict(set)
    for unit, service in rows:
        offered[unit].add(service)
    counts = Counter(c for s in offered.values() for n in range(1, len(s) + 1) for c in itertools.combinations(sorted(s), n))
    n = len(offered)
    want = {}
    for items, found in counts.items():
        if len(items) > 1 and found >= 5 and 100 * found >= n:
            expected = 1.0
            for i in items:
                expected *= counts[i,] / n
            want["+".join(items)] = (len(items), found, pytest.approx(found / n), pytest.approx(found / n / expected))
    assert {r[0]: tuple(r)[1:] for r in analytics.service_bundles(spark, root).collect()} == want
    assert an.service_bundles(read_table(spark, root, "facility_services").limit(0)).count() == 0


def test_saved_flag_model_scores_later_arrivals(spark, sf001, scratch):
    scored = models.sus_flag_scoring(spark, sf001, out=scratch)
    starts = F.to_timestamp_ntz(F.lit(str(models.SCORING_STARTS)))
    later = read_table(spark, sf001, "work_assignments").where(F.col("DT_CARGA") >= starts)
    assert scored.count() == later.count()
    keys = ["PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "DT_CARGA"]
    known = later.withColumn("Y", F.upper(F.trim("TP_SUS_NAO_SUS"))).where("Y in ('S', 'N')").groupBy(*keys).agg(F.max("Y").alias("Y"))
    shares = scored.join(known, keys).agg(F.avg((F.col("Y") == F.col("PREDICTED")).cast("int")), F.avg((F.col("Y") == "S").cast("int"))).first()
    assert shares[0] >= max(shares[1], 1 - shares[1]) + 0.1
    # a table with no row before the cut-off is scored by the saved model alone
    later.write.parquet(scratch + "/new/work_assignments.parquet")
    assert spark_rows(models.sus_flag_scoring(spark, scratch + "/new", out=scratch)) == spark_rows(scored)
