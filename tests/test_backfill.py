import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from healthreg.plans import backfill, curation
from healthreg.sinks.versions import replace_parts
from tests.oracle import duck, spark_rows


def _months(root):
    return [r[0] for r in duck(root).execute("SELECT DISTINCT PERIODO FROM work_assignments ORDER BY 1").fetchall()]


def test_period_backfill_equals_month_by_month_and_resumes(spark, sf0001, scratch):
    as_of = dt.date(2024, 4, 15)
    out = os.path.join(scratch, "wf")
    months = _months(sf0001)
    # a stopped run: only two months were done
    partial = backfill.curated_workforce_months(spark, sf0001, months[:2], 35, as_of)
    replace_parts(partial, out + "/data", "PERIODO", months[:2])
    backfill._record(spark, out, months[:2], as_of)
    before = os.listdir(os.path.join(out, "data", f"PERIODO={months[0]}"))
    got = backfill.period_backfill(spark, sf0001, as_of=as_of, out=out)
    assert os.listdir(os.path.join(out, "data", f"PERIODO={months[0]}")) == before  # not rebuilt
    want = []
    for m in months:
        want += [(m, *r) for r in spark_rows(curation.curated_workforce(spark, sf0001, m, 35, as_of))]
    assert spark_rows(got) == sorted(want, key=lambda r: tuple((x is None, type(x).__name__, repr(x)) for x in r))
    again = backfill.period_backfill(spark, sf0001, as_of=as_of, out=out)
    assert spark_rows(again) == spark_rows(got)
    # another ingestion date rebuilds every month whole
    total = got.count()
    later = backfill.period_backfill(spark, sf0001, as_of=dt.date(2024, 5, 1), out=out)
    assert later.count() == total
    assert {r[0] for r in later.select("DATA_INGESTAO").distinct().collect()} == {dt.date(2024, 5, 1)}
    # and so does the first date, whose rows are no longer there
    back = backfill.period_backfill(spark, sf0001, as_of=as_of, out=out)
    assert {r[0] for r in back.select("DATA_INGESTAO").distinct().collect()} == {as_of}


def test_services_backfill(spark, sf0001, scratch):
    as_of = dt.date(2024, 4, 15)
    got = backfill.services_backfill(spark, sf0001, as_of=as_of, out=scratch)
    months = [r[0] for r in duck(sf0001).execute("SELECT DISTINCT PERIODO FROM facility_services").fetchall()]
    total = sum(curation.curated_services(spark, sf0001, m, 35, as_of).count() for m in months)
    assert got.count() == total and got.columns[0] == "PERIODO"


def test_upsert_month_replaces_only_that_month(spark, sf0001, scratch):
    d0, d1 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    start = backfill.period_backfill(spark, sf0001, as_of=d0, out=scratch + "/b")
    replace_parts(start, scratch + "/h", "PERIODO", _months(sf0001))
    before = spark_rows(start)
    months = _months(sf0001)
    p = months[-1]
    month = curation.curated_workforce(spark, sf0001, p, 35, d1)
    after = backfill.upsert_month(spark, scratch + "/h", month, p)
    rows = spark_rows(after)
    assert [r for r in rows if r[0] != p] == [r for r in before if r[0] != p]
    assert sorted(r[-1] for r in rows if r[0] == p) == [d1] * month.count()
    twice = backfill.upsert_month(spark, scratch + "/h", month, p)
    assert spark_rows(twice) == rows
    empty = backfill.upsert_month(spark, scratch + "/h", month.limit(0), p)
    assert empty.where(F.col("PERIODO") == p).count() == 0


def test_partitioned_writes_give_few_files_per_month(spark, sf0001, scratch):
    from healthreg.sinks.files import clustered_for_write

    df = spark.read.parquet(f"{sf0001}/work_assignments.parquet").repartition(8)
    clustered_for_write(df, ["PERIODO"], files_per_value=2).write.partitionBy("PERIODO").parquet(scratch + "/c")
    months = [d for d in os.listdir(scratch + "/c") if d.startswith("PERIODO=")]
    counts = [len([f for f in os.listdir(f"{scratch}/c/{m}") if f.endswith(".parquet")]) for m in months]
    assert max(counts) <= 3
    assert spark.read.parquet(scratch + "/c").count() == df.count()


def test_stopped_backfill_keeps_finished_months(spark, sf0001, scratch, monkeypatch):
    as_of = dt.date(2024, 4, 15)
    build = backfill.curated_workforce_months
    asked = []

    def stopping(spark, root, months, state, as_of):
        if len(asked) == 2:
            raise RuntimeError("stopped")
        asked.append(months)
        return build(spark, root, months, state, as_of)

    monkeypatch.setattr(backfill, "curated_workforce_months", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.period_backfill(spark, sf0001, as_of=as_of, out=scratch)
    finished = {m for months in asked for m in months}
    asked.clear()
    monkeypatch.setattr(backfill, "MONTHS_PER_JOB", 100)
    backfill.period_backfill(spark, sf0001, as_of=as_of, out=scratch)
    assert finished and set(asked[0]) == set(_months(sf0001)) - finished


def test_period_range_is_the_union_of_its_months(spark, sf0001):
    as_of = dt.date(2024, 4, 15)
    months = _months(sf0001)[3:5]
    got = backfill.curated_workforce_by_period_range(spark, sf0001, *months, as_of=as_of)
    single = [backfill.curated_workforce_by_period_range(spark, sf0001, m, m, as_of=as_of) for m in months]
    assert spark_rows(got) == spark_rows(single[0].union(single[1])) != []
    month = curation.curated_workforce(spark, sf0001, months[0], 35, as_of)
    assert spark_rows(single[0].drop("PERIODO")) == spark_rows(month)
    assert backfill.curated_workforce_by_period_range(spark, sf0001, months[1], months[0]).count() == 0
