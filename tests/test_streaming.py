import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from healthreg.plans import backfill, history, landing
from healthreg.sinks.versions import read_version
from healthreg.streaming import archives as SA
from healthreg.streaming import assignments as S
from tests.oracle import assert_same_bag

TABLES = ["facility_registry", "municipality_registry", "occupation_codes", "professional_registry"]


@pytest.fixture(scope="module")
def split_root(spark, tmp_path_factory):
    """sf0.001 with work_assignments stored as four files in arrival order;
    the first two are visible at first, the rest are added later."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").coalesce(1).write.parquet(f"{root}/{t}.parquet")
    wa = spark.read.parquet(f"{src}/work_assignments.parquet")
    ordered = wa.withColumn("_q", F.ntile(4).over(Window.orderBy("DT_CARGA")))
    parts = []
    for q in range(1, 5):
        part = f"{root}/parts/{q}"
        ordered.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(part)
        parts.append(part)
    return src, root, parts


def _publish(root, parts):
    """Move part files into the streamed table folder, in order."""
    os.makedirs(f"{root}/work_assignments.parquet", exist_ok=True)
    for i, part in enumerate(parts):
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(part, name), f"{root}/work_assignments.parquet/part-{os.path.basename(part)}-{i}.parquet")


CASES = [
    ("assignment_stream_curate", S.assignment_stream_curate, backfill.ASSIGNMENT_STREAM_CURATE_SQL),
    ("assignment_dedup_stream", S.assignment_dedup_stream, history.ASSIGNMENT_DEDUP_SQL),
    ("facility_headcount_stream", S.facility_headcount_stream, S.FACILITY_HEADCOUNT_STREAM_SQL),
    ("arrival_counts_stream", S.arrival_counts_stream, S.ARRIVAL_COUNTS_STREAM_SQL),
    ("month_close_stream", S.month_close_stream, S.MONTH_CLOSE_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql_across_batches_and_restart(spark, split_root, name, job, sql, scratch):
    src, root, parts = split_root
    if not os.path.exists(f"{root}/work_assignments.parquet"):
        _publish(root, parts[:2])
    out = os.path.join(scratch, "out")
    job(spark, root, out=out, max_files=1)
    if any(os.path.exists(p) and any(n.endswith(".parquet") for n in os.listdir(p)) for p in parts[2:]):
        _publish(root, parts[2:])
    final = job(spark, root, out=out, max_files=1)
    assert_same_bag(final, src, sql)
    rerun = job(spark, root, out=out, max_files=1)
    assert_same_bag(rerun, src, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_single_batch(spark, sf001, name, job, sql, scratch):
    assert_same_bag(job(spark, sf001, out=scratch), sf001, sql)


def test_archive_stream_equals_landing(spark, sf001, scratch):
    streamed = SA.archive_arrival_stream(spark, sf001, out=scratch + "/s")
    landed = landing.snapshot_landing(spark, sf001, out=scratch + "/l")
    cols = ["PERIODO", "ARCHIVE_PATH", "MEMBER_NAME", "QT_LINHAS"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, landed.select(cols).collect()))
    again = SA.archive_arrival_stream(spark, sf001, out=scratch + "/s")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, streamed.collect()))


def test_watch_landing_folder_lands_new_archives_once(spark, scratch):
    from tests.test_landing import make_zip, month_members

    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "batch_a"))
    with open(os.path.join(folder, "batch_a", "registry_snapshot_202401.zip"), "wb") as fh:
        fh.write(make_zip(month_members("202401")))
    with open(os.path.join(folder, "batch_a", "LEIAME.txt"), "wb") as fh:
        fh.write(b"made-up note, not an archive")
    out = os.path.join(scratch, "out")
    first = SA.watch_landing_folder(spark, folder, out).collect()
    assert len(first) == 7
    os.makedirs(os.path.join(folder, "batch_b"))
    with open(os.path.join(folder, "batch_b", "registry_snapshot_202402.ZIP"), "wb") as fh:
        fh.write(make_zip(month_members("202402")))
    second = SA.watch_landing_folder(spark, folder, out)
    got = sorted((r.PERIODO, r.MEMBER_NAME) for r in second.collect())
    assert len(got) == 14 and {p for p, _ in got} == {"202401", "202402"}
    kept = {(r.ARCHIVE_PATH, r.MEMBER_NAME): r.DT_CONCLUSAO for r in first}
    assert all(kept[(r.ARCHIVE_PATH, r.MEMBER_NAME)] == r.DT_CONCLUSAO for r in second.collect() if r.PERIODO == "202401")
    assert os.path.exists(os.path.join(out, "members", "batch_b", "202402", "tbMunicipio202402.csv"))


def test_month_close_counts_files_in_any_order(spark, scratch):
    # made-up arrivals: files reach the stream newest first; one more comes
    # after its month has been emitted
    def publish(name, rows):
        part = f"{scratch}/{name}"
        frame = spark.createDataFrame(rows, "PERIODO string, T string")
        frame.select("PERIODO", F.to_timestamp_ntz("T").alias("DT_CARGA")).coalesce(1).write.parquet(part)
        _publish(scratch, [part])

    publish("1", [("202402", "2024-03-02 00:00:00"), ("202401", "2024-03-01 00:00:00")])
    publish("2", [("202401", "2024-02-08 00:00:00"), ("202401", "2024-02-01 00:00:00")])
    first = S.month_close_stream(spark, scratch, out=f"{scratch}/out", max_files=1)
    assert sorted(map(tuple, first.collect())) == [("202401", 2, 1), ("202402", 1, 0)]
    publish("3", [("202401", "2024-02-03 00:00:00"), ("202402", "2024-03-04 00:00:00")])
    second = S.month_close_stream(spark, scratch, out=f"{scratch}/out", max_files=1)
    assert sorted(map(tuple, second.collect())) == [("202401", 2, 2), ("202402", 2, 0)]
    emitted = spark.read.parquet(f"{scratch}/out/closed").select("PERIODO", "ON_TIME_ROWS")
    assert [tuple(r) for r in emitted.collect()] == [("202401", 2)]


def _publish_arrivals(spark, scratch, name, rows):
    part = f"{scratch}/{name}"
    frame = spark.createDataFrame(rows, "PERIODO string, CO_PROFISSIONAL_SUS string, T string")
    others = [F.lit(None).cast("string").alias(c) for c in S.RECORD_COLUMNS if c not in frame.columns]
    frame.select("PERIODO", "CO_PROFISSIONAL_SUS", *others, F.to_timestamp_ntz("T").alias("DT_CARGA")).coalesce(1).write.parquet(part)
    _publish(scratch, [part])


def test_records_keep_their_first_arrival_in_any_order_of_files(spark, scratch):
    # made-up arrivals: the first file holds the later copies
    _publish_arrivals(spark, scratch, "1", [("202401", "a", "2024-02-09 00:00:00"), ("202401", "b", "2024-02-09 00:00:00")])
    _publish_arrivals(spark, scratch, "2", [("202401", "a", "2024-02-01 00:00:00"), ("202402", "a", "2024-03-01 00:00:00")])

    def run():
        sink = S.assignment_dedup_stream(spark, scratch, f"{scratch}/out", 1)
        return sorted((r.PERIODO, r.CO_PROFISSIONAL_SUS, str(r.DT_CARGA)[:10]) for r in sink.collect())

    first = [("202401", "a", "2024-02-01"), ("202401", "b", "2024-02-09"), ("202402", "a", "2024-03-01")]
    assert run() == first
    _publish_arrivals(spark, scratch, "3", [("202401", "b", "2024-02-10 00:00:00"), ("202402", "c", "2024-03-02 00:00:00")])
    assert run() == first + [("202402", "c", "2024-03-02")]
    assert run() == first + [("202402", "c", "2024-03-02")]


def test_only_days_that_are_over_are_published(spark, scratch):
    # made-up arrivals: the second file adds a row to a day already published
    schema = spark.createDataFrame([], S.ARRIVAL_COUNTS_SCHEMA).schema

    def run():
        counts = S.arrival_counts_stream(spark, scratch, f"{scratch}/out", 1)
        published = read_version(spark, f"{scratch}/out/closed_days", schema)
        return [sorted((r.WINDOW_START.day, r.ROWS, r.PROFESSIONALS) for r in df.collect()) for df in (counts, published)]

    _publish_arrivals(spark, scratch, "1", [("202401", "a", "2024-02-01 23:59:59"), ("202401", "a", "2024-02-02 00:00:00")])
    assert run() == [[(1, 1, 1), (2, 1, 1)], [(1, 1, 1)]]
    _publish_arrivals(spark, scratch, "2", [("202401", "b", "2024-02-01 12:00:00"), ("202401", None, "2024-02-03 00:00:00")])
    assert run() == [[(1, 2, 2), (2, 1, 1), (3, 1, 0)], [(1, 2, 2), (2, 1, 1)]]
