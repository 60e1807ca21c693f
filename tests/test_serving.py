import datetime as dt
import os

import pytest

from healthreg.plans import serving
from healthreg.sinks import contracts, files, jdbc, tables
from healthreg.sources import delimited
from tests.oracle import assert_same_bag, spark_rows


def test_value_rules(spark):
    rows = [("01310100", "abc  ", "x"), ("01310-100", "abcd", None), ("2147483648", None, "xy"), ("", "ab", "")]
    df = spark.createDataFrame(rows, "n string, v string, c string")
    contract = contracts.TableContract(
        "T", (contracts.Field("n", "integer"), contracts.Field("v", "varchar", 3), contracts.Field("c", "char", 1))
    )
    bad = sorted((r.COLUMN_NAME, r.BAD_VALUE) for r in contracts.violations(df, contract).collect())
    assert bad == [("C", "xy"), ("N", ""), ("N", "01310-100"), ("N", "2147483648"), ("V", "abcd")]
    typed = contracts.conform(df.limit(1), contract).collect()[0]
    assert typed.n == 1310100


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_schema_violations_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    df = serving.schema_violations(spark, root)
    assert df.columns == ["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "COLUMN_NAME", "BAD_VALUE"]
    assert_same_bag(df, root, serving.SCHEMA_VIOLATIONS_SQL)


def test_serving_table_refresh_replaces_rows(spark, sf001, scratch):
    table = "svc_refresh_test"
    out = serving.serving_table_refresh(spark, sf001, out=scratch, table=table)
    assert [c for c, _ in out.dtypes] == contracts.CURATED_SERVICOS.names
    assert dict(out.dtypes)["CO_SERVICO"] == "int"
    assert_same_bag(out, sf001, serving.SERVING_TABLE_REFRESH_SQL)
    # a second month replaces, never appends
    again = serving.serving_table_refresh(spark, sf001, period="202301", out=scratch, table=table)
    assert again.count() == spark.table(table).count()
    assert {r[0] for r in spark.table(table).select("DATA_INGESTAO").distinct().collect()} == {dt.date.today()}


def test_failed_load_keeps_old_rows(spark, scratch):
    table = "svc_fail_test"
    tables.create_table(spark, table, contracts.CURATED_SERVICOS, scratch + "/t")
    good = spark.createDataFrame([("F1", "100", "007", "D", "2024-04-15")], "a string, b string, c string, d string, e string")
    tables.replace_contents(spark, good, table, contracts.CURATED_SERVICOS)
    bad = spark.createDataFrame(
        [("F2", "100", "007", "D", "2024-04-15"), ("F3", "1O0", "007", "D", "2024-04-15")],
        "a string, b string, c string, d string, e string",
    )
    with pytest.raises(tables.SchemaViolation):
        tables.replace_contents(spark, bad, table, contracts.CURATED_SERVICOS)
    assert [tuple(r) for r in spark.table(table).collect()] == [("F1", 100, 7, "D", dt.date(2024, 4, 15))]
    assert [(n, t) for _, n, t in tables.describe(spark, table)] == [
        ("CO_UNIDADE", "string"),
        ("CO_SERVICO", "int"),
        ("CO_CLASSIFICACAO", "int"),
        ("DS_CLASSIFICACAO_SERVICO", "string"),
        ("DATA_INGESTAO", "date"),
    ]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_population_table_load(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    out = serving.population_table_load(spark, root, out=scratch, table=f"pop_{root_name}")
    assert out.dtypes == [("CO_MUNICIPIO", "int"), ("NO_MUNICIPIO", "string"), ("POPULACAO", "int")]
    assert_same_bag(out, root, serving.POPULATION_TABLE_LOAD_SQL)


def test_population_load_rejects_long_names(spark, scratch):
    table = "pop_reject"
    ok = spark.createDataFrame([("350010", " CIDADE ", "100"), ("#N/A", "OUTRA", "5")], "co_municipio string, no_municipio string, populacao string")
    serving.load_population(spark, ok, table, scratch + "/pop")
    assert sorted(spark_rows(spark.table(table)), key=repr) == sorted([(350010, "CIDADE", 100), (None, "OUTRA", 5)], key=repr)
    bad = spark.createDataFrame([("350020", "X" * 51, "1")], "co_municipio string, no_municipio string, populacao string")
    with pytest.raises(tables.SchemaViolation):
        serving.load_population(spark, bad, table, scratch + "/pop")
    assert spark.table(table).count() == 2


def test_jdbc_refresh_truncates_and_keeps_definition(spark):
    url = "jdbc:derby:memory:healthreg_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stale = spark.createDataFrame([("OLD", 1, 1, "X", dt.date(2020, 1, 1))], contracts.CURATED_SERVICOS.schema)
    stale.write.jdbc(url, "SERVICOS", mode="overwrite", properties=props)
    rows = spark.createDataFrame(
        [("F1", "100", "007", "D", "2024-04-15"), ("F1", "100", "007", "D", "2024-04-15")],
        "a string, b string, c string, d string, e string",
    )
    assert jdbc.refresh_jdbc(rows, url, "SERVICOS", contracts.CURATED_SERVICOS, props) == 2
    back = spark.read.jdbc(url, "SERVICOS", properties=props)
    assert sorted(tuple(r) for r in back.collect()) == [("F1", 100, 7, "D", dt.date(2024, 4, 15))] * 2
    bad = spark.createDataFrame([("F2", "x", "007", "D", "2024-04-15")], "a string, b string, c string, d string, e string")
    with pytest.raises(tables.SchemaViolation):
        jdbc.refresh_jdbc(bad, url, "SERVICOS", contracts.CURATED_SERVICOS, props)
    assert spark.read.jdbc(url, "SERVICOS", properties=props).count() == 2


def test_comma_csv_round_trip_keeps_text_exactly(spark, scratch):
    # made-up rows covering quoting, empty text, NULL and outer spaces
    rows = [("0350", "a,b", ' say "hi" '), ("", None, "#N/A"), (None, "x", ""), ("0350", "a,b", ' say "hi" ')]
    df = spark.createDataFrame(rows, "co string, name string, v string")
    delimited.write_delimited(df, scratch + "/c", single_file=True)
    names = [n for n in os.listdir(scratch + "/c") if n.startswith("part-")]
    assert len(names) == 1
    text = open(os.path.join(scratch, "c", names[0]), encoding="utf-8").read()
    assert "\r" not in text and text.startswith("co,name,v\n")
    back = delimited.read_comma_csv(spark, scratch + "/c")
    assert back.columns == ["co", "name", "v"]
    assert sorted(spark_rows(back), key=repr) == sorted(rows, key=repr)


def test_read_delimited_names_missing_columns(spark, scratch):
    path = scratch + "/t.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("B;A;EXTRA\n1;2;3\n")
    df = delimited.read_delimited(spark, path, required=("A", "B"))
    assert df.select("A", "B").collect()[0] == (("2", "1"))
    with pytest.raises(ValueError, match="CO_X"):
        delimited.read_delimited(spark, path, required=("A", "CO_X"))


def test_read_delimited_latin1(spark, scratch):
    path = scratch + "/l.csv"
    with open(path, "wb") as fh:
        fh.write("NOME;V\nSÃO;\"a;b\"\n".encode("iso-8859-1"))
    df = delimited.read_delimited(spark, path, encoding="ISO-8859-1")
    assert tuple(df.collect()[0]) == ("SÃO", "a;b")


def test_write_curated_replaces_one_period(spark, scratch):
    df = spark.createDataFrame([("a", "1")], "x string, y string")
    p1 = files.write_curated(df, scratch, "cur", "202401", single_file=True)
    assert p1.endswith("cur_202401/cur_202401.csv")
    files.write_curated(df.union(df), scratch, "cur", "202402")
    files.write_curated(df.limit(0), scratch, "cur", "202401", single_file=True)
    assert open(p1.replace("file:", "")).read() == "x,y\n"
    assert delimited.read_delimited(spark, scratch + "/cur_202402", sep=",").count() == 2


def test_load_csv_binds_by_position_and_refuses_short_rows(spark, scratch):
    table = "svc_csv_load"
    tables.create_table(spark, table, contracts.CURATED_SERVICOS, scratch + "/t")
    good = os.path.join(scratch, "good.csv")
    with open(good, "w", encoding="utf-8") as fh:
        # other header names: columns bind by position
        fh.write("u,s,c,d,dt\nF1,100,007,\"A, B\",2024-04-15\nF2,,7,\"\",2024-04-15\n")
    got = sorted(spark_rows(tables.load_csv(spark, good, table, contracts.CURATED_SERVICOS)), key=repr)
    assert got == sorted([("F1", 100, 7, "A, B", dt.date(2024, 4, 15)), ("F2", None, 7, "", dt.date(2024, 4, 15))], key=repr)
    short = os.path.join(scratch, "short.csv")
    with open(short, "w", encoding="utf-8") as fh:
        fh.write("u,s,c,d,dt\nF3,100,007,X,2024-04-15\nF4,100\n")
    with pytest.raises(tables.MalformedRows):
        tables.load_csv(spark, short, table, contracts.CURATED_SERVICOS)
    assert spark.table(table).count() == 2


def test_month_shift_and_period_key(spark):
    from healthreg.functions import periods

    df = spark.createDataFrame([(dt.date(2024, 5, 31),), (dt.date(2024, 1, 15),)], "d date")
    got = [r[0] for r in df.select(periods.period_key(periods.shift_months("d", 3))).collect()]
    assert got == ["202402", "202310"]
    assert periods.default_period(dt.date(2024, 5, 31)) == "202402"
    assert periods.default_period(dt.date(2024, 1, 15)) == "202310"
    idx = spark.createDataFrame([("202312",), ("202401",), ("20241",), (None,)], "p string").select(
        periods.month_index("p").alias("i"), periods.previous_period("p").alias("q")
    ).collect()
    assert idx[1].i - idx[0].i == 1 and idx[1].q == "202312" and idx[2].i is None and idx[3].i is None
