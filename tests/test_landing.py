import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from healthreg.plans import landing
from healthreg.sources import archives as arch
from healthreg.sources import zipmembers as zm
from tests.oracle import assert_same_bag

LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def make_zip(members: dict[str, bytes], truncate: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    data = buf.getvalue()
    return data[: len(data) // 2] if truncate else data


def month_members(period: str, facility_rows: str = "") -> dict[str, bytes]:
    # made-up registry members: header plus a row or two
    body = {
        "tbEstabelecimento": "CO_UNIDADE;CO_MUNICIPIO_GESTOR;CO_ESTADO_GESTOR;NO_FANTASIA;NO_BAIRRO;CO_CEP\r\n"
        "3500001;350010;35;\"CLINICA \"\"A\"\"\";CENTRO;01310100\r\n" + facility_rows,
        "tbMunicipio": "CO_MUNICIPIO;NO_MUNICIPIO;CO_SIGLA_ESTADO\r\n350010;SÃO PAULO;SP\r\n",
        "tbCargaHorariaSus": "CO_UNIDADE;CO_PROFISSIONAL_SUS;CO_CBO;TP_SUS_NAO_SUS\r\n3500001;P1;225125;S\r\n3500001;P1;225125;S\r\n",
        "tbAtividadeProfissional": "CO_CBO;DS_ATIVIDADE_PROFISSIONAL\r\n225125;MEDICO\r\n",
        "tbDadosProfissionalSus": "CO_PROFISSIONAL_SUS;NO_PROFISSIONAL\r\nP1;\"NOME;COM SEP\"\r\n",
        "rlEstabServClass": "CO_UNIDADE;CO_SERVICO;CO_CLASSIFICACAO\r\n3500001;100;001\r\n",
        "tbClassificacaoServico": "CO_SERVICO_ESPECIALIZADO;CO_CLASSIFICACAO_SERVICO;DS_CLASSIFICACAO_SERVICO\r\n100;001;X\r\n",
    }
    return {f"{t}{period}.csv": text.encode("iso-8859-1") for t, text in body.items()}


@pytest.fixture()
def listing(spark):
    # made-up landing folder: a sound archive, an incomplete one, one with an
    # unsafe member name, one cut off half way, and two files that are not archives
    t = dt.datetime(2024, 5, 1)
    good = month_members("202403")
    incomplete = dict(list(month_members("202402").items())[:3])
    rows = [
        ("file:/landing/b1/registry_snapshot_202403.ZIP", make_zip(good)),
        ("file:/landing/b1/registry_snapshot_202402.zip", make_zip(incomplete)),
        ("file:/landing/b1/registry_snapshot_202401.zip", make_zip({**month_members("202401"), "../x.csv": b"a\n"})),
        ("file:/landing/b1/registry_snapshot_202312.zip", make_zip(month_members("202312"), truncate=True)),
        ("file:/landing/b1/registry_snapshot_notes.zip", b"not a zip"),
        ("file:/landing/b1/LEIAME.txt", b"PK"),
    ]
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, c in rows], LISTING)


def test_integrity_statuses(spark, listing):
    got = {r.path.rsplit("/", 1)[1]: (r.PERIODO, r.STATUS, r.N_MEMBERS) for r in arch.integrity(listing).collect()}
    assert got == {
        "registry_snapshot_202403.ZIP": ("202403", "ok", 7),
        "registry_snapshot_202402.zip": ("202402", "incomplete", 3),
        "registry_snapshot_202401.zip": ("202401", "unsafe", 8),
        "registry_snapshot_202312.zip": ("202312", "corrupt", None),
        "registry_snapshot_notes.zip": (None, "not_archive", None),
        "LEIAME.txt": (None, "not_archive", None),
    }


def test_record_counter_honours_quoted_line_breaks():
    c = zm.RecordCounter()
    for chunk in (b'H1;H2\r\n1;"a\r\nb"\r', b"\n2;x\r\n", b"3;y"):
        c.feed(chunk)
    assert c.total() == 4


def test_unsafe_names():
    assert zm.unsafe_name("../x.csv") and zm.unsafe_name("/etc/x") and zm.unsafe_name("a/../../b")
    assert not zm.unsafe_name("tbMunicipio202401.csv") and not zm.unsafe_name("sub/x..csv")


def test_landing_once_and_resume(spark, listing, scratch):
    empty = spark.createDataFrame([], arch.MANIFEST_SCHEMA)
    after = landing.land_and_record(spark, listing, empty, scratch)
    rows = {(r.ARCHIVE_PATH.rsplit("/", 1)[1], r.MEMBER_NAME): r for r in after.collect()}
    assert len([k for k in rows if k[0].endswith("202403.ZIP")]) == 7
    assert len([k for k in rows if k[0].endswith("202402.zip")]) == 3
    assert not any(k[0].endswith(("202401.zip", "202312.zip")) for k in rows)
    assert rows[("registry_snapshot_202403.ZIP", "tbCargaHorariaSus202403.csv")].QT_LINHAS == 2
    landed = os.path.join(scratch, "members", "b1", "202403", "tbMunicipio202403.csv")
    assert open(landed, "rb").read() == month_members("202403")["tbMunicipio202403.csv"]
    assert not os.path.exists(os.path.join(scratch, "members", "b1", "x.csv"))
    assert not os.path.exists(os.path.join(scratch, "members", "b1", "202401"))
    # a rerun from the recorded manifest extracts nothing again
    again = landing.land_and_record(spark, listing, after, scratch)
    done = again.where(F.col("ARCHIVE_PATH").endswith("202403.ZIP"))
    assert sorted(map(tuple, done.collect())) == sorted(
        tuple(r) for r in after.where(F.col("ARCHIVE_PATH").endswith("202403.ZIP")).collect()
    )


def test_pending_periods_by_name(spark, listing):
    manifest = spark.createDataFrame(
        [("202403", "file:/landing/b1/registry_snapshot_202403.ZIP", m, 1, dt.datetime(2024, 5, 2)) for m in month_members("202403")]
        + [("202402", "file:/landing/b1/registry_snapshot_202402.zip", m, 1, None) for m in month_members("202402")],
        arch.MANIFEST_SCHEMA,
    )
    got = sorted(tuple(r) for r in arch.pending(listing, manifest).collect())
    assert [p for p, _ in got] == ["202312", "202401", "202402"]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_pending_periods_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(landing.pending_periods(spark, root), root, landing.PENDING_PERIODS_SQL)


def test_monthly_refresh_end_to_end(spark, listing, scratch, monkeypatch):
    root = os.path.join(scratch, "tables")
    listing.write.parquet(os.path.join(root, "snapshot_archives.parquet"))
    spark.createDataFrame([], arch.MANIFEST_SCHEMA).write.parquet(os.path.join(root, "extraction_manifest.parquet"))
    out = os.path.join(scratch, "out")
    report = landing.monthly_refresh(
        spark, root, as_of="2024-06-30", out=out, services_table="svc_e2e", workforce_table="wf_e2e"
    )
    assert [tuple(r) for r in report.orderBy("TABLE_NAME").collect()] == [
        ("CURATED_ESTABELECIMENTOS", "202403", 2, 0, True),
        ("CURATED_SERVICOS", "202403", 1, 0, True),
    ]
    wf = spark.table("wf_e2e").collect()
    assert wf[0].NO_PROFISSIONAL == "NOME;COM SEP" and wf[0].CO_CEP == 1310100 and wf[0].NO_MUNICIPIO == "SÃO PAULO"
    assert wf[0].DATA_INGESTAO == dt.date(2024, 6, 30)
    again = landing.monthly_refresh(
        spark, root, as_of="2024-06-30", out=out, services_table="svc_e2e", workforce_table="wf_e2e"
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, report.collect()))
    assert spark.table("wf_e2e").count() == 2
    with pytest.raises(ValueError, match="corrupt"):
        landing.monthly_refresh(spark, root, period="202312", as_of="2024-06-30", out=out)
    assert not os.path.exists(os.path.join(out, "curated", "curated_servicos_202312"))


def test_monthly_refresh_rejects_bad_postcodes(spark, scratch):
    t = dt.datetime(2024, 5, 1)
    members = month_members("202403", facility_rows="3500002;350010;35;B;;01310-100\r\n")
    members["tbCargaHorariaSus202403.csv"] += b"3500002;P1;225125;N\r\n"
    listing = spark.createDataFrame([("file:/l/b/registry_snapshot_202403.zip", t, 1, bytearray(make_zip(members)))], LISTING)
    root = os.path.join(scratch, "tables")
    listing.write.parquet(os.path.join(root, "snapshot_archives.parquet"))
    spark.createDataFrame([], arch.MANIFEST_SCHEMA).write.parquet(os.path.join(root, "extraction_manifest.parquet"))
    with pytest.raises(landing.RefreshRejected):
        landing.run_monthly_refresh(spark, root, period="202403", as_of="2024-06-30", out=scratch + "/o",
                                    services_table="svc_rej", workforce_table="wf_rej")
    assert spark.table("svc_rej").count() == 1
    assert not spark.catalog.tableExists("wf_rej")


def test_listing_without_bytes_reads_archives_in_place(spark, listing, scratch):
    # the same archives as real files, listed the way binaryFile lists them
    folder = os.path.join(scratch, "landing", "b1")
    os.makedirs(folder)
    for r in listing.collect():
        with open(os.path.join(folder, r.path.rsplit("/", 1)[1]), "wb") as fh:
            fh.write(bytes(r.content))
    files = spark.read.format("binaryFile").load(folder).drop("content")
    got = {r.path.rsplit("/", 1)[1]: r.STATUS for r in arch.integrity(files).collect()}
    assert got["registry_snapshot_202403.ZIP"] == "ok" and got["registry_snapshot_202401.zip"] == "unsafe"
    assert got["registry_snapshot_202312.zip"] == "corrupt" and got["LEIAME.txt"] == "not_archive"
    empty = spark.createDataFrame([], arch.MANIFEST_SCHEMA)
    after = landing.land_and_record(spark, files, empty, os.path.join(scratch, "out"))
    assert after.where(F.col("ARCHIVE_PATH").endswith("202403.ZIP")).count() == 7
    landed = os.path.join(scratch, "out", "members", "b1", "202403", "tbMunicipio202403.csv")
    assert open(landed, "rb").read() == month_members("202403")["tbMunicipio202403.csv"]


def test_member_level_landing_is_all_or_nothing(spark, scratch):
    # made-up archive whose last member's bytes are damaged after zipping
    members = month_members("202405")
    data = bytearray(make_zip(members))
    name = list(members)[-1].encode()
    at = data.rfind(name, 0, data.find(b"PK\x01\x02"))
    data[at + len(name) + 5] ^= 0xFF
    folder = os.path.join(scratch, "landing", "b2")
    os.makedirs(folder)
    with open(os.path.join(folder, "registry_snapshot_202405.zip"), "wb") as fh:
        fh.write(bytes(data))
    with open(os.path.join(folder, "registry_snapshot_202403.zip"), "wb") as fh:
        fh.write(make_zip(month_members("202403")))
    files = spark.read.format("binaryFile").load(folder).drop("content")
    empty = spark.createDataFrame([], arch.MANIFEST_SCHEMA)
    after = landing.land_and_record(spark, files, empty, os.path.join(scratch, "out"))
    assert {r.ARCHIVE_PATH.rsplit("/", 1)[1] for r in after.collect()} == {"registry_snapshot_202403.zip"}
    assert after.count() == 7
    assert not os.path.exists(os.path.join(scratch, "out", "members", "b2", "202405")) or not [
        n for n in os.listdir(os.path.join(scratch, "out", "members", "b2", "202405"))
    ]
    rows = {r.MEMBER_NAME: r.QT_LINHAS for r in after.collect()}
    assert rows["tbCargaHorariaSus202403.csv"] == 2


def test_member_shapes_in_place_equal_in_row(spark, listing, scratch):
    from healthreg.operators import curate

    folder = os.path.join(scratch, "landing", "b1")
    os.makedirs(folder)
    for r in listing.collect():
        with open(os.path.join(folder, r.path.rsplit("/", 1)[1]), "wb") as fh:
            fh.write(bytes(r.content))
    files = spark.read.format("binaryFile").load(folder)
    in_row = arch.member_shapes(files, curate.REQUIRED_COLUMNS)
    in_place = arch.member_shapes(files.drop("content"), curate.REQUIRED_COLUMNS)
    assert sorted(map(tuple, in_place.collect())) == sorted(map(tuple, in_row.collect()))
    assert in_row.count() == 7 + 3 + 8


def test_monthly_refresh_into_a_database(spark, listing, scratch):
    root = os.path.join(scratch, "tables")
    listing.write.parquet(os.path.join(root, "snapshot_archives.parquet"))
    spark.createDataFrame([], arch.MANIFEST_SCHEMA).write.parquet(os.path.join(root, "extraction_manifest.parquet"))
    url = "jdbc:derby:memory:refresh_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    report = landing.monthly_refresh(
        spark, root, period="202403", as_of="2024-06-30", out=scratch + "/o",
        services_table="SVC_DB", workforce_table="WF_DB", jdbc_url=url, jdbc_properties=props, catalog_tables=False,
    )
    assert all(r.LOADED for r in report.collect())
    wf = spark.read.jdbc(url, "WF_DB", properties=props).collect()
    assert len(wf) == 2 and wf[0].CO_CEP == 1310100 and wf[0].DATA_INGESTAO.isoformat() == "2024-06-30"
    assert spark.read.jdbc(url, "SVC_DB", properties=props).count() == 1
    assert not spark.catalog.tableExists("WF_DB")


def test_commit_member_is_idempotent(scratch):
    dest = os.path.join(scratch, "d")
    os.makedirs(os.path.join(dest, "202401"))
    tmp = os.path.join(dest, "202401", ".landing-x")
    with open(tmp, "w") as fh:
        fh.write("a;b\n")
    zm.commit_member(tmp, "m.csv", "202401", dest, True)
    zm.commit_member(tmp, "m.csv", "202401", dest, True)  # a retried task
    assert open(os.path.join(dest, "202401", "m.csv")).read() == "a;b\n"


def test_month_with_missing_required_column_is_not_curated(spark, scratch):
    t = dt.datetime(2024, 5, 1)
    members = month_members("202403")
    # made-up municipality member without its name column
    members["tbMunicipio202403.csv"] = "CO_MUNICIPIO;CO_SIGLA_ESTADO\r\n350010;SP\r\n".encode("iso-8859-1")
    listing = spark.createDataFrame([("file:/l/b/registry_snapshot_202403.zip", t, 1, bytearray(make_zip(members)))], LISTING)
    root = os.path.join(scratch, "tables")
    listing.write.parquet(os.path.join(root, "snapshot_archives.parquet"))
    spark.createDataFrame([], arch.MANIFEST_SCHEMA).write.parquet(os.path.join(root, "extraction_manifest.parquet"))
    out = os.path.join(scratch, "o")
    with pytest.raises(ValueError, match="NO_MUNICIPIO"):
        landing.monthly_refresh(spark, root, period="202403", as_of="2024-06-30", out=out, services_table="svc_miss", workforce_table="wf_miss")
    assert not os.path.exists(os.path.join(out, "curated"))
    assert not spark.catalog.tableExists("svc_miss")


def test_integrity_check_writes_quarantine_table(spark, listing, scratch):
    root = os.path.join(scratch, "tables")
    listing.write.parquet(os.path.join(root, "snapshot_archives.parquet"))
    result = {r.path: r.STATUS for r in landing.archive_integrity_check(spark, root, out=scratch + "/o").collect()}
    quarantined = {r.path: r.STATUS for r in spark.read.parquet(scratch + "/o/quarantine").collect()}
    assert quarantined == {p: s for p, s in result.items() if s != "ok"}
    assert len(quarantined) == 5


def test_encrypted_archive_is_corrupt():
    # made up: a plain archive whose headers claim encryption
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("tbMunicipio202403.csv", "A;B\r\n1;2\r\n")
    data = bytearray(buf.getvalue())
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    assert zm._inspect_zip(io.BytesIO(bytes(data)), "202403")[0] == "corrupt"


def refresh(spark, scratch, archives, manifest=(), **kwargs):
    """Report of a refresh of 202403 from (path, bytes) and manifest rows."""
    t = dt.datetime(2024, 5, 1)
    root = os.path.join(scratch, "tables")
    rows = [(p, t, len(c), bytearray(c)) for p, c in archives]
    spark.createDataFrame(rows, LISTING).write.parquet(os.path.join(root, "snapshot_archives.parquet"))
    spark.createDataFrame(list(manifest), arch.MANIFEST_SCHEMA).write.parquet(os.path.join(root, "extraction_manifest.parquet"))
    report = landing.monthly_refresh(spark, root, period="202403", as_of="2024-06-30", out=os.path.join(scratch, "out"), **kwargs)
    return sorted(tuple(r)[2:] for r in report.collect())


def test_refresh_lands_members_that_the_manifest_lost(spark, scratch):
    path, members = "file:/landing/b1/registry_snapshot_202403.zip", month_members("202403")
    done = [("202403", path, name, 1, dt.datetime(2024, 5, 2)) for name in members]
    tables = {"services_table": "svc_lost", "workforce_table": "wf_lost"}
    assert refresh(spark, scratch, [(path, make_zip(members))], done, **tables) == [(1, 0, True), (2, 0, True)]


def test_refresh_combines_partial_archives_and_ignores_stray_files(spark, scratch):
    # made-up delivery: the seven members in two archives, and a text file
    # under the name of a third
    members = list(month_members("202403").items())
    archives = [
        ("file:/landing/b1/registry_snapshot_202403.zip", make_zip(dict(members[:3]))),
        ("file:/landing/b2/registry_snapshot_202403.zip", make_zip(dict(members[3:]))),
        ("file:/landing/b3/registry_snapshot_202403.zip", b"not a zip"),
    ]
    tables = {"services_table": "svc_part", "workforce_table": "wf_part"}
    assert refresh(spark, scratch, archives, **tables) == [(1, 0, True), (2, 0, True)]


def test_refresh_keeps_line_breaks_inside_quotes(spark, scratch):
    members = month_members("202403")
    name = "tbEstabelecimento202403.csv"
    members[name] = members[name].replace(b'CLINICA ""A""', b"CLINICA\r\nSUL")
    path = "file:/landing/b1/registry_snapshot_202403.zip"
    tables = {"services_table": "svc_break", "workforce_table": "wf_break"}
    assert refresh(spark, scratch, [(path, make_zip(members))], **tables) == [(1, 0, True), (2, 0, True)]
    row = spark.table("wf_break").first()
    assert row.NO_FANTASIA.split() == ["CLINICA", "SUL"] and row.NO_BAIRRO == "CENTRO" and row.CO_CEP == 1310100


def test_refresh_refuses_short_records(spark, scratch):
    members = month_members("202403", facility_rows="3500002;350010;35\r\n")
    path = "file:/landing/b1/registry_snapshot_202403.zip"
    with pytest.raises(Exception, match="(?i)malformed"):
        refresh(spark, scratch, [(path, make_zip(members))], services_table="svc_short", workforce_table="wf_short")
