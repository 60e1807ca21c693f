import glob
import hashlib
import io
import zipfile

from pyspark.sql import functions as F

from healthreg.operators import curate
from healthreg.plans import deliveries
from healthreg.sinks.versions import read_version
from healthreg.sources import splitting
from healthreg.sources.archives import INTEGRITY_SCHEMA, name_period_col
from healthreg.sources.deliveries import parse_members
from healthreg.sources.zipmembers import RAW_TABLES
from tests.oracle import duck, spark_rows

# Made-up month in two archives: the second one holds a facility whose staff is
# listed in the first.
HEADERS = {table: ";".join(columns) for table, columns in curate.REQUIRED_COLUMNS.items()}
FIRST = {
    "tbEstabelecimento": 'u1;a; 035 ;"x;""y""\r\nz";b;1\r\nu2;a;33;x;b;1\r\n;a;35;nobody;b;1\r\nu4;a;SP;x;b;1\r\n',
    "tbMunicipio": "a;A;SP\r\n\r\nb;B;RJ",
    "tbCargaHorariaSus": "u1;p1;1;S\r\nu2;p2;1;S\r\nu3;p3;1;S\r\nu4;p4;1;S\r\n;p5;1;S\r\n",
    "tbAtividadeProfissional": "1;m\xe9dico\r\n",
    "tbDadosProfissionalSus": "p3;C\r\np2;B\r\np1;A\r\np4;D\r\n;E\r\n",
    "rlEstabServClass": "u3;1;1\r\nu2;1;1\r\n",
    "tbClassificacaoServico": "1;1;x\r\n",
}
SECOND = {"tbEstabelecimento": "u3;a;35;x;b;1\r\nu2;a;+35;x;b;1\r\n"}


def _archive(bodies):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for table in RAW_TABLES:
            z.writestr(f"{table}202401.csv", (HEADERS[table] + "\r\n" + bodies.get(table, "")).encode("ISO-8859-1"))
    return buffer.getvalue()


def test_each_state_gets_the_records_it_needs(spark, scratch):
    files = [("/a/registry_snapshot_202401.zip", _archive(FIRST)), ("/b/registry_snapshot_202401.zip", _archive(SECOND)),
             ("/b/registry_snapshot_202402.zip", b"PK\x03\x04 cut off"), ("/b/notes.txt", b"no archive")]
    spark.createDataFrame(files, "path string, content binary").write.parquet(scratch + "/in/snapshot_archives.parquet")
    got = deliveries.state_archive_split(spark, scratch + "/in", out=scratch + "/out").collect()
    assert len(got) == 2 * 2 * 7
    bodies = {}
    for row in got:
        place = splitting.archive_place(scratch + "/out/archives", row.ARCHIVE_PATH, row.PERIODO, row.STATE)
        with zipfile.ZipFile(place) as z:
            content = z.read(row.MEMBER_NAME)
        assert hashlib.sha256(content).hexdigest() == row.SHA256
        table = row.MEMBER_NAME[:-10]
        header, body = content.decode("ISO-8859-1").split("\r\n", 1)
        assert header == HEADERS[table]
        bodies[row.ARCHIVE_PATH[1], row.STATE, table] = (row.RECORDS, body)
    assert bodies["a", 35, "tbEstabelecimento"] == (2, 'u1;a; 035 ;"x;""y""\r\nz";b;1\r\n;a;35;nobody;b;1\r\n')
    assert bodies["a", 33, "tbEstabelecimento"] == (1, "u2;a;33;x;b;1\r\n")
    assert bodies["b", 33, "tbEstabelecimento"] == (0, "")
    assert bodies["a", 35, "tbCargaHorariaSus"] == (3, "u1;p1;1;S\r\nu2;p2;1;S\r\nu3;p3;1;S\r\n")
    assert bodies["a", 33, "tbCargaHorariaSus"] == (1, "u2;p2;1;S\r\n")
    assert bodies["a", 35, "tbDadosProfissionalSus"] == (3, "p3;C\r\np2;B\r\np1;A\r\n")
    assert bodies["a", 33, "tbDadosProfissionalSus"] == (1, "p2;B\r\n")
    assert bodies["a", 35, "rlEstabServClass"] == (2, "u3;1;1\r\nu2;1;1\r\n")
    assert bodies["a", 33, "tbMunicipio"] == (2, "a;A;SP\r\nb;B;RJ")
    left_out = read_version(spark, scratch + "/out/left_out", spark.createDataFrame([], INTEGRITY_SCHEMA).schema)
    assert {r.path for r in left_out.collect()} == {"/b/registry_snapshot_202402.zip", "/b/notes.txt"}


def test_a_state_curates_the_same_from_its_own_archives(spark, sf0001, scratch):
    split = deliveries.state_archive_split(spark, sf0001, out=scratch)
    state = duck(sf0001).execute("SELECT TRY_CAST(CO_ESTADO_GESTOR AS INT) AS s FROM facility_registry GROUP BY 1 ORDER BY count(*) DESC").fetchone()[0]
    national = spark.read.parquet(f"{sf0001}/snapshot_archives.parquet").join(split.selectExpr("ARCHIVE_PATH AS path").distinct(), "path", "left_semi")
    own = [(p, open(p, "rb").read()) for p in glob.glob(f"{scratch}/archives/STATE={state}/*/*/*")]
    assert len(own) == national.count() > 0

    def workforce(archives):
        named = archives.select("path", name_period_col().alias("PERIODO"), F.explode(F.array(*map(F.lit, RAW_TABLES))).alias("TABLE_NAME"))
        members = named.withColumn("MEMBER_NAME", F.concat("TABLE_NAME", "PERIODO", F.lit(".csv")))
        records = parse_members(archives, members, curate.REQUIRED_COLUMNS)
        tables = {
            name: records.where(records.TABLE_NAME == name).select("PERIODO", *(records.VALUES[i].alias(c) for i, c in enumerate(columns)))
            for name, columns in curate.REQUIRED_COLUMNS.items()
        }
        places = curate.facility_municipality(tables["tbEstabelecimento"], tables["tbMunicipio"], state, ("PERIODO",))
        return spark_rows(curate.workforce(
            tables["tbCargaHorariaSus"], places, tables["tbAtividadeProfissional"], tables["tbDadosProfissionalSus"], ("PERIODO",)
        ))

    rows = workforce(spark.createDataFrame(own, "path string, content binary"))
    assert rows and rows == workforce(national)
