import pytest
from pyspark.sql import functions as F

from healthreg.operators import scd2
from healthreg.plans import history as H
from healthreg.sources.tables import read_table
from tests.oracle import assert_same_bag, spark_rows

CASES = [
    ("facility_current_directory", H.facility_current_directory, H.FACILITY_CURRENT_DIRECTORY_SQL),
    ("facility_snapshot_diff", H.facility_snapshot_diff, H.FACILITY_SNAPSHOT_DIFF_SQL),
    ("facility_lifetimes", H.facility_lifetimes, H.FACILITY_LIFETIMES_SQL),
    ("professional_tenure", H.professional_tenure, H.PROFESSIONAL_TENURE_SQL),
    ("workforce_month_over_month", H.workforce_month_over_month, H.WORKFORCE_MONTH_OVER_MONTH_SQL),
    ("professional_transfers", H.professional_transfers, H.PROFESSIONAL_TRANSFERS_SQL),
    ("professional_name_canonical", H.professional_name_canonical, H.PROFESSIONAL_NAME_CANONICAL_SQL),
    ("population_code_repair", H.population_code_repair, H.POPULATION_CODE_REPAIR_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql(spark, request, root_name, name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same_bag(job(spark, root), root, sql)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_assignment_dedup(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    assert_same_bag(H.assignment_dedup(spark, root, out=scratch), root, H.ASSIGNMENT_DEDUP_SQL)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_scd2_all_at_once_equals_month_by_month(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    whole = H.facility_history_scd2(spark, root, out=scratch + "/a")
    assert_same_bag(whole, root, H.FACILITY_HISTORY_SCD2_SQL)
    facilities = read_table(spark, root, "facility_registry")
    months = sorted(r[0] for r in facilities.select("PERIODO").distinct().collect())
    history = spark.createDataFrame([], scd2.HISTORY_SCHEMA)
    for i, m in enumerate(months[:6]):
        history = scd2.merge_months(history, facilities.where(F.col("PERIODO") <= m))
        if i % 3 == 2:
            history = history.checkpoint()
    history = scd2.merge_months(history, facilities)
    again = scd2.merge_months(history, facilities)
    assert spark_rows(history) == spark_rows(whole)
    assert spark_rows(again) == spark_rows(whole)


def test_scd2_takes_months_in_any_order(spark, sf001):
    facilities = read_table(spark, sf001, "facility_registry")
    months = sorted(r[0] for r in facilities.select("PERIODO").distinct().collect())
    whole = scd2.merge_months(spark.createDataFrame([], scd2.HISTORY_SCHEMA), facilities)
    recent = facilities.where(F.col("PERIODO").isin(months[len(months) // 2 :: 2]))
    history = scd2.merge_months(spark.createDataFrame([], scd2.HISTORY_SCHEMA), recent).checkpoint()
    assert spark_rows(history) != spark_rows(whole)
    assert spark_rows(scd2.merge_months(history, facilities)) == spark_rows(whole)
