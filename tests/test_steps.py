import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from healthreg.plans import steps
from tests.oracle import assert_same_bag, duck, spark_rows

CASES = [
    ("state_filter", steps.state_filter, steps.STATE_FILTER_SQL),
    ("service_class_join", steps.service_class_join, steps.SERVICE_CLASS_JOIN_SQL),
    ("service_facility_join", steps.service_facility_join, steps.SERVICE_FACILITY_JOIN_SQL),
    ("assignment_occupation_join", steps.assignment_occupation_join, steps.ASSIGNMENT_OCCUPATION_JOIN_SQL),
    ("assignment_facility_join", steps.assignment_facility_join, steps.ASSIGNMENT_FACILITY_JOIN_SQL),
    ("assignment_professional_join", steps.assignment_professional_join, steps.ASSIGNMENT_PROFESSIONAL_JOIN_SQL),
    ("schema_conform", steps.schema_conform, steps.SCHEMA_CONFORM_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_step_matches_sql(spark, request, root_name, name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same_bag(job(spark, root), root, sql)


def test_curated_csv_sink_round_trip(spark, sf001, scratch):
    assert_same_bag(steps.curated_csv_sink(spark, sf001, out=scratch), sf001, steps.CURATED_CSV_SINK_SQL)


def test_curated_csv_sink_writes_in_parallel(spark, sf001, scratch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = steps.curated_csv_sink(spark, sf001, out=scratch)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({r[0] for r in got.select(F.input_file_name()).distinct().collect()}) > 1


def test_snapshot_csv_scan_equals_member_parsed_directly(spark, sf001, scratch):
    got = steps.snapshot_csv_scan(spark, sf001, out=scratch)
    archives = duck(sf001).execute("SELECT path, content FROM snapshot_archives").fetchall()
    period = max(p.rsplit("_", 1)[1][:6] for p, _ in archives if p.rsplit("/", 1)[1].lower().startswith("registry_snapshot_2"))
    content = [c for p, c in archives if period in p][0]
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        text = z.read(f"tbEstabelecimento{period}.csv").decode("iso-8859-1")
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    header, body = rows[0], [r for r in rows[1:] if r]
    want = sorted((tuple(v if v != "" else None for v in r) for r in body), key=repr)
    assert got.columns == header
    assert sorted(spark_rows(got), key=repr) == want
