import datetime as dt

import pytest
from pyspark.sql import functions as F

from healthreg.operators import curate
from healthreg.plans import curation
from tests.oracle import assert_same_bag, duck


def test_in_state_rule_reads_codes_as_integers(spark):
    rows = [("35",), ("035",), (" 35 ",), ("+35",), ("33",), ("SP",), ("",), ("35.0",), (None,), ("99999999999",)]
    df = spark.createDataFrame(rows, "CO_ESTADO_GESTOR string")
    kept = sorted(r[0] for r in curate.in_state(df, 35).collect())
    assert kept == sorted(["35", "035", " 35 ", "+35"])


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_in_state_facilities_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(curation.in_state_facilities(spark, root), root, curation.IN_STATE_FACILITIES_SQL)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_curated_workforce_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    df = curation.curated_workforce(spark, root)
    assert df.columns == [*curate.WORKFORCE_COLUMNS, "DATA_INGESTAO"]
    assert_same_bag(df, root, curation.CURATED_WORKFORCE_SQL)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_curated_services_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    df = curation.curated_services(spark, root)
    assert df.columns == [*curate.SERVICES_COLUMNS, "DATA_INGESTAO"]
    assert_same_bag(df, root, curation.CURATED_SERVICES_SQL)


def test_curation_every_month_is_nonempty_and_uses_as_of(spark, sf001):
    periods = [r[0] for r in duck(sf001).execute("SELECT DISTINCT PERIODO FROM work_assignments ORDER BY 1").fetchall()]
    df = curation.curated_workforce(spark, sf001, period=periods[0], as_of="2024-04-15")
    assert df.count() > 0
    assert {r[0] for r in df.select("DATA_INGESTAO").distinct().collect()} == {dt.date(2024, 4, 15)}


def test_services_join_is_exact_text_and_multiplies(spark):
    fac = spark.createDataFrame(
        [("F1", "M1", "35", "A", None, "1"), ("F1", "M1", "35", "A", None, "1"), ("F2", "M1", "33", "B", None, "2")],
        "CO_UNIDADE string, CO_MUNICIPIO_GESTOR string, CO_ESTADO_GESTOR string, NO_FANTASIA string, NO_BAIRRO string, CO_CEP string",
    )
    mun = spark.createDataFrame([("M1", "X", "SP")], "CO_MUNICIPIO string, NO_MUNICIPIO string, CO_SIGLA_ESTADO string")
    offered = spark.createDataFrame(
        [("F1", "100", "007"), ("F1", "100", "7"), ("F2", "100", "007"), (None, "100", "007")],
        "CO_UNIDADE string, CO_SERVICO string, CO_CLASSIFICACAO string",
    )
    classes = spark.createDataFrame(
        [("100", "007", "D")], "CO_SERVICO_ESPECIALIZADO string, CO_CLASSIFICACAO_SERVICO string, DS_CLASSIFICACAO_SERVICO string"
    )
    out = curate.services(offered, classes, curate.facility_municipality(fac, mun, 35)).collect()
    assert sorted(tuple(r) for r in out) == [("F1", "100", "007", "D"), ("F1", "100", "007", "D")]


def test_national_workforce_state_35_equals_curated(spark, sf001, scratch):
    nat = curation.national_workforce_by_state(spark, sf001, as_of="2024-04-15", out=scratch + "/nat")
    assert nat.columns[0] == "STATE"
    first = nat.count()
    assert_same_bag(
        nat.where(F.col("STATE") == 35).drop("STATE"),
        sf001,
        curation.CURATED_WORKFORCE_SQL.replace("current_date", "DATE '2024-04-15'"),
    )
    # a rewrite of the same month replaces its folders rather than appending
    again = curation.national_workforce_by_state(spark, sf001, as_of="2024-04-15", out=scratch + "/nat")
    assert again.count() == first


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [curation.curated_workforce, curation.curated_services])
def test_curation_plan_is_pushed_down_and_jvm_only(spark, sf001, job):
    df = job(spark, sf001, period="202406", as_of="2024-04-15")
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(PERIODO,202406)" in formatted
    # the facility scan reads only the columns the curation uses
    assert "NO_RAZAO_SOCIAL" not in formatted and "NU_ENDERECO" not in formatted


def test_cli_runs_a_job(spark, sf0001, scratch):
    from healthreg import cli

    assert cli.find_job("curated_services") is curation.curated_services
    assert cli.main(["in_state_facilities", "--root", sf0001, "--write", scratch + "/f"]) == 0
    assert spark.read.parquet(scratch + "/f").count() == curation.in_state_facilities(spark, sf0001).count()
