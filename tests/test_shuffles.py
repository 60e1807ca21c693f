"""How often jobs shuffle their rows, and into how many tasks."""

from pyspark.sql import functions as F

from healthreg.operators import analytics, curate, history, models, names, quality, skew
from healthreg.sinks import versions
from healthreg.sources.tables import read_table
from healthreg.streaming import assignments as stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_larger_files_are_grouped_by_more_tasks(spark, sf0001, monkeypatch):
    rows = read_table(spark, sf0001, "work_assignments")
    monkeypatch.setattr(skew, "GROUPED_BYTES", 6000)
    grown = skew.gathered(rows, "CO_UNIDADE")
    assert grown.rdd.getNumPartitions() == skew.partitions_for(rows) > 8
    assert grown.count() == rows.count()


def test_records_are_shuffled_once_for_dedup_and_write(spark, sf0001, scratch):
    records = history.dedup_records(read_table(spark, sf0001, "work_assignments"))
    assert plan(records).count("Exchange") == 1
    records.write.partitionBy("PERIODO").parquet(scratch + "/r")
    months = records.select("PERIODO").distinct().count()
    assert len(spark.read.parquet(scratch + "/r").inputFiles()) <= 2 * months


def test_first_arrivals_are_searched_in_as_many_tasks_as_the_files_need(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(skew, "GROUPED_BYTES", 6000)
    rows = stream.assignment_dedup_stream(spark, sf0001, out=scratch)
    tasks = {path.rsplit("/part-", 1)[1][:5] for path in rows.inputFiles()}
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.agg(F.count("*")).first()[0] == history.dedup_records(read_table(spark, sf0001, "work_assignments")).count()


def test_parts_are_written_without_a_shuffle(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("a", "202401"), ("b", "202402")], "v string, PERIODO string")
    monkeypatch.setattr(type(rows), "repartitionByRange", None)
    versions.replace_parts(rows, scratch, "PERIODO", ["202401", "202402"])
    assert versions.read_version(spark, scratch, rows.schema, "PERIODO").count() == 2


def test_assignments_elsewhere_are_left_out_before_the_joins(spark):
    rows = spark.createDataFrame([("3500011",), ("3500012",), ("3300011",), (None,)], "CO_UNIDADE string")
    kept = curate.at_places_of(rows, rows.where("CO_UNIDADE = '3500011'"))
    assert sorted(r[0] for r in kept.collect()) == ["3500011", "3500012"]


def test_flag_model_learns_equal_rows_once(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("b", 1.0)] * 50, "CO_CBO string, Y double")
    trained, count = [], models.flag_counts
    monkeypatch.setattr(models, "flag_counts", lambda train, encoded: trained.append(train.count()) or count(train, encoded))
    _, counts, prior = models.fit_flag_model(rows, ["CO_CBO"])
    assert trained == [3] and abs(prior - 2 / 3) < 1e-9
    assert {tuple(r) for r in counts["CO_CBO"].collect()} == {("a", 50.0, 50), ("b", 50.0, 100)}


def test_rollup_does_not_repeat_rows_per_level(spark):
    people = [("350001A", "p"), ("350001B", "p"), ("350002A", "p"), ("330001A", "p"), ("350001A", None), ("350001A", "q"), ("999999Z", "q")]
    rows = spark.createDataFrame(people, "CO_UNIDADE string, CO_PROFISSIONAL_SUS string")
    out = analytics.rollup(rows, rows.where("CO_UNIDADE <> '999999Z'"))
    assert "distinct" not in plan(out)
    counts = {(r.LEVEL, r.CO_UNIDADE or r.MUNICIPALITY or r.STATE): (r.ASSIGNMENTS, r.PROFESSIONALS) for r in out.collect()}
    assert counts == {
        (3, "350001A"): (3, 2), (3, "350001B"): (1, 1), (3, "350002A"): (1, 1), (3, "330001A"): (1, 1),
        (2, "350001"): (4, 2), (2, "350002"): (1, 1), (2, "330001"): (1, 1), (1, "35"): (5, 2), (1, "33"): (1, 1), (0, None): (6, 2),
    }


def test_headcount_does_not_repeat_rows_per_distinct_count(spark, sf0001):
    assert "Expand" not in plan(analytics.facility_headcount(read_table(spark, sf0001, "work_assignments")))


def test_names_are_grouped_by_as_many_tasks_as_the_files_need(spark, sf0001, monkeypatch):
    monkeypatch.setattr(skew, "GROUPED_BYTES", 1000)
    rows = read_table(spark, sf0001, "professional_registry")
    assert "REPARTITION_BY_NUM" in plan(names.canonical_names(rows))


def test_repeated_rows_are_grouped_by_as_many_tasks_as_the_files_need(spark, sf0001, monkeypatch):
    monkeypatch.setattr(skew, "GROUPED_BYTES", 1000)
    rows = read_table(spark, sf0001, "work_assignments")
    assert "REPARTITION_BY_NUM" in plan(quality.duplicate_rows({"work_assignments": rows}))


def test_capacity_is_grouped_by_as_many_tasks_as_the_files_need(spark, sf0001, monkeypatch):
    monkeypatch.setattr(skew, "GROUPED_BYTES", 1000)
    rows = read_table(spark, sf0001, "work_assignments")
    assert "REPARTITION_BY_NUM" in plan(analytics.weekly_capacity(rows))


def test_staff_of_states_is_grouped_by_as_many_tasks_as_the_files_need(spark, sf0001, monkeypatch):
    facilities, assignments = (read_table(spark, sf0001, t) for t in ("facility_registry", "work_assignments"))
    whole = sorted(map(str, analytics.state_summary(facilities, assignments).collect()))
    monkeypatch.setattr(skew, "GROUPED_BYTES", 1000)
    spread = analytics.state_summary(facilities, assignments)
    assert plan(spread).count("REPARTITION_BY_NUM") >= 2
    assert sorted(map(str, spread.collect())) == whole


def test_nearly_distinct_values_are_dealt_out_before_they_are_counted(spark, sf0001, monkeypatch):
    tables = {"professional_registry": read_table(spark, sf0001, "professional_registry")}
    whole = quality.column_profile(tables)
    monkeypatch.setattr(quality, "COUNTED_VALUES", 1000)
    spread = quality.column_profile(tables)
    assert "REPARTITION_BY_NUM" in plan(spread)
    assert sorted(map(str, spread.collect())) == sorted(map(str, whole.collect()))
