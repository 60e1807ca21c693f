"""Tables keep their rows when a write fails, and months landed once stay landed."""

import datetime as dt
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from healthreg.plans import deliveries, landing
from healthreg.sinks import contracts, tables, versions
from healthreg.sources import archives as arch
from healthreg.sources import records
from healthreg.sources.delimited import read_delimited
from healthreg.sources.zipmembers import RecordCounter
from tests.oracle import spark_rows
from tests.test_landing import LISTING, make_zip, month_members, refresh


def failing(df):
    """``df`` with a row that cannot be computed, so that writing it fails."""
    column = df.columns[0]
    return df.withColumn(column, F.when(F.rand() >= 0, F.raise_error(F.lit("made-up failure"))).otherwise(F.col(column)))


def test_failed_final_write_keeps_the_served_rows(spark, scratch):
    table, contract = "svc_final_write", contracts.CURATED_SERVICOS
    tables.create_table(spark, table, contract, scratch + "/t")
    rows = spark.createDataFrame([("F1", "100", "007", "D", "2024-04-15")], "a string, b string, c string, d string, e string")
    tables.replace_contents(spark, rows, table, contract)
    before = spark_rows(spark.table(table))
    with pytest.raises(Exception, match="made-up failure"):
        tables.load_checked(spark, failing(contracts.bind(rows, contract)), table, contract)
    assert spark_rows(spark.table(table)) == before != []
    # a session that does not know the table finds its newest rows
    spark.sql(f"DROP TABLE {table}")
    tables.create_table(spark, table, contract, scratch + "/t")
    assert spark_rows(spark.table(table)) == before


def test_failed_month_leaves_all_months_readable(spark, scratch):
    rows = spark.createDataFrame([("a", "202401"), ("b", "202402"), ("c", "202402")], "v string, PERIODO string")
    versions.replace_parts(rows, scratch, "PERIODO", ["202401", "202402"])
    with pytest.raises(Exception, match="made-up failure"):
        versions.replace_parts(failing(rows), scratch, "PERIODO", ["202402"])
    read = lambda: spark_rows(versions.read_version(spark, scratch, rows.schema, "PERIODO"))
    assert read() == spark_rows(rows)
    versions.replace_parts(rows.where("v = 'b'"), scratch, "PERIODO", ["202401", "202402"])
    assert read() == [("b", "202402")]


def test_month_delivered_in_two_folders_counts_once(spark, scratch):
    data = make_zip(month_members("202403"))
    archives = [(f"file:/landing/{b}/registry_snapshot_202403.zip", data) for b in ("b1", "b2")]
    assert refresh(spark, scratch, archives, services_table="svc_twice", workforce_table="wf_twice") == [(1, 0, True), (2, 0, True)]


def listing(spark, months):
    rows = [(f"file:/l/b/registry_snapshot_{m}.zip", dt.datetime(2024, 5, 1), 1, bytearray(data)) for m, data in months.items()]
    return spark.createDataFrame(rows, LISTING)


def test_stopped_landing_extracts_only_the_rest(spark, scratch):
    archives = listing(spark, {m: make_zip(month_members(m)) for m in ("202401", "202402", "202403")})
    # a run that stopped after two archives
    arch.land(archives.where("path not like '%202403%'"), scratch + "/members", scratch + "/journal")
    members = os.path.join(scratch, "members", "b")
    landed = {m: os.stat(os.path.join(members, m, f"tbMunicipio{m}.csv")).st_mtime_ns for m in ("202401", "202402")}
    after = landing.land_and_record(spark, archives, spark.createDataFrame([], arch.MANIFEST_SCHEMA), scratch)
    assert after.count() == 21 and after.where("DT_CONCLUSAO is null").count() == 0
    assert landed == {m: os.stat(os.path.join(members, m, f"tbMunicipio{m}.csv")).st_mtime_ns for m in landed}


def test_older_month_never_replaces_a_newer_one(spark, scratch):
    sound = {m: make_zip(month_members(m)) for m in ("202402", "202403")}
    names = {"services_table": "svc_newest", "workforce_table": "wf_newest"}
    for folder, months in (("a", sound), ("b", sound | {"202403": sound["202403"][:500]})):
        listing(spark, months).write.parquet(f"{scratch}/{folder}/snapshot_archives.parquet")
    report = landing.refresh_latest_month(spark, scratch + "/a", as_of="2024-06-30", out=scratch + "/o", **names)
    assert {r.PERIODO for r in report.collect()} == {"202403"}
    with pytest.raises(landing.UnsoundArchives, match="202403"):
        landing.refresh_latest_month(spark, scratch + "/b", as_of="2024-06-30", out=scratch + "/o", **names)


FIELDS = st.lists(st.text(alphabet='ab";\r\n', max_size=6), min_size=2, max_size=3)


@settings(max_examples=200, deadline=None)
@given(st.lists(FIELDS, min_size=1, max_size=8), st.integers(1, 12), st.booleans())
def test_blocks_of_any_size_give_the_same_records(rows, size, final):
    lines = [";".join('"' + f.replace('"', '""') + '"' for f in row).encode() for row in rows]
    data = b"\n".join(lines) + b"\n" * final
    found = []
    for start in range(0, len(data), size):
        quoted = bool(data[:start].count(b'"') % 2)
        found += records.block_records(io.BytesIO(data), start, min(start + size, len(data)), quoted)
    assert [r for r in found if r] == lines
    counter = RecordCounter()
    counter.feed(data)
    assert counter.total() == len(lines)


def test_file_with_line_breaks_is_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_BYTES", 1_000)
    rows = [(str(i), 'a "b"\nc' if i % 7 == 0 else f"é;{i}") for i in range(2_000)]
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="ISO-8859-1", newline="") as f:
        f.write("id;text\r\n" + "".join(f'{i};"' + t.replace('"', '""') + '"\r\n' for i, t in rows))
    df = read_delimited(spark, path, encoding="ISO-8859-1", multiline=True, strict=True)
    assert sorted(map(tuple, df.collect())) == sorted(rows)
    assert df.groupBy(F.spark_partition_id()).count().count() > 4


def test_deliveries_are_put_together(spark, scratch):
    # made-up deliveries of 202403: one region sends the assignments apart, with
    # a damaged copy, and corrects the professionals; another sends all again
    # unchanged; 202404 lacks its lookups
    members = month_members("202403")
    first = dict(list(members.items())[:2] + list(members.items())[3:])
    corrected = members["tbDadosProfissionalSus202403.csv"].replace(b"NOME;COM SEP", b"NOVO\r\nNOME")
    assignments = {"tbCargaHorariaSus202403.csv": members["tbCargaHorariaSus202403.csv"]}
    damaged = bytearray(make_zip(assignments))
    damaged[60] ^= 0xFF
    day = lambda d: dt.datetime(2024, 5, d)
    sent = [
        ("file:/d/r1/a.zip", day(1), make_zip(first)),
        ("file:/d/r1/b.zip", day(2), make_zip(assignments)),
        ("file:/d/r1/c.zip", day(3), bytes(damaged)),
        ("file:/d/r1/d.ZIP", day(4), make_zip({"tbDadosProfissionalSus202403.csv": corrected})),
        ("file:/d/r1/e.zip", day(5), make_zip(members)[:300]),
        ("file:/d/r1/notes.txt", day(5), b"notes"),
        ("file:/d/r2/a.zip", day(1), make_zip({n: d for n, d in members.items() if "Profissional2" not in n and "DadosP" not in n})),
        ("file:/d/r2/b.zip", day(1), make_zip(dict(list(month_members("202404").items())[2:3]))),
    ]
    spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in sent], LISTING).write.parquet(scratch + "/t/archive_deliveries.parquet")
    got = deliveries.delivery_consolidation(spark, scratch + "/t", as_of="2024-06-30", out=scratch + "/o").collect()
    assert [(r.PERIODO, r.CO_UNIDADE, r.NO_PROFISSIONAL, r.NO_FANTASIA) for r in got] == 2 * [("202403", "3500001", "NOVO\r\nNOME", 'CLINICA "A"')]
    read = lambda name, schema: [tuple(r) for r in versions.read_version(spark, f"{scratch}/o/{name}", spark.createDataFrame([], schema).schema).collect()]
    assert sorted(read("set_aside", "path string, PROBLEM string")) == [("file:/d/r1/c.zip", "damaged"), ("file:/d/r1/e.zip", "unreadable")]
    [(month, lacking)] = read("incomplete", "PERIODO string, LACKING array<string>")
    assert month == "202404" and len(lacking) == 6
    assert ("file:/d/r1/d.ZIP", "tbDadosProfissionalSus202403.csv") in read("supply", "path string, MEMBER_NAME string")
    assert len(read("curated_services", "CO_UNIDADE string")) == 1
