import numpy as np
import pytest
from pyspark.sql import functions as F

from healthreg.operators import models
from healthreg.plans import models as M


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_sus_imputation_beats_majority_on_holdout(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    pred = M.sus_flag_imputation(spark, root, out=scratch)
    wa = spark.read.parquet(f"{root}/work_assignments.parquet")
    f = F.upper(F.regexp_replace("TP_SUS_NAO_SUS", r"^\s+|\s+$", ""))
    micros = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col("DT_CARGA"))
    known = f.isin("S", "N")
    targets = wa.where(~known | f.isNull() | (known & (F.pmod(micros, F.lit(10)) == 0)))
    assert pred.count() == targets.count()
    hold = wa.where(known & (F.pmod(micros, F.lit(10)) == 0)).select(f.alias("FLAG")).collect()
    flags = [r.FLAG for r in hold]
    majority = max(flags.count("S"), flags.count("N")) / len(flags)
    scored = pred.where("HOLDOUT").collect()
    # rows are scored one by one; compare through the row keys
    truth = wa.where(known & (F.pmod(micros, F.lit(10)) == 0)).select(
        "PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "DT_CARGA", f.alias("FLAG")
    )
    joined = pred.where("HOLDOUT").join(truth, ["PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "DT_CARGA"], "inner")
    acc = joined.select(F.avg((F.col("PREDICTED") == F.col("FLAG")).cast("double"))).first()[0]
    assert len(scored) == len(flags)
    assert acc >= majority + 0.05, (acc, majority)
    info = spark.read.parquet(scratch + "/models/*/info").first()
    assert info.FIRST_PERIOD <= info.LAST_PERIOD


def test_clusters_assign_nearest_centre(spark, sf001):
    wa = spark.read.parquet(f"{sf001}/work_assignments.parquet")
    p = wa.agg(F.max("PERIODO")).first()[0]
    feats = models.facility_features(
        spark.read.parquet(f"{sf001}/facility_services.parquet").where(F.col("PERIODO") == p), wa.where(F.col("PERIODO") == p)
    )
    model, assigned = models.cluster_facilities(feats, k=5)
    centres = np.array(model.stages[-1].clusterCenters())
    for r in assigned.select("features", "CLUSTER").collect():
        d = ((centres - r.features.toArray()) ** 2).sum(axis=1)
        assert d[r.CLUSTER] <= d.min() + 1e-9
    again = M.facility_service_clusters(spark, sf001, k=5)
    first = M.facility_service_clusters(spark, sf001, k=5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_forecast_interval_from_recent_changes(spark):
    # made-up monthly series for two municipalities; one month missing (zero)
    rows = [("350010", p, v) for p, v in [("202401", 10), ("202402", 12), ("202403", 13), ("202404", 15), ("202405", 16), ("202406", 18)]]
    rows += [("350020", p, v) for p, v in [("202401", 5), ("202402", 5), ("202404", 4), ("202405", 4), ("202406", 3)]]
    series = spark.createDataFrame(rows, "CO_MUNICIPIO string, PERIODO string, PROFESSIONALS long")
    got = {r.CO_MUNICIPIO: r for r in models.forecast_next(series, 6).collect()}
    for code, values in (("350010", [10, 12, 13, 15, 16, 18]), ("350020", [5, 5, 0, 4, 4, 3])):
        sd = float(np.std(np.diff(values), ddof=1))
        r = got[code]
        assert r.FORECAST == values[-1] and r.LAST_VALUE == values[-1] and r.FORECAST_PERIOD == "202407"
        assert r.HIGH == pytest.approx(round(values[-1] + 1.96 * sd, 2), abs=0.011)
        assert r.LOW == pytest.approx(round(max(0.0, values[-1] - 1.96 * sd), 2), abs=0.011)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_forecast_holds_up_on_held_out_months(spark, request, root_name):
    """Forecast each of the last six months from the months before it: the
    chosen forecast is no worse than a six-month least-squares trend, and
    most actual values fall inside the interval."""
    from healthreg.functions.periods import month_index
    from healthreg.sources.tables import read_table

    root = request.getfixturevalue(root_name)
    series = models.monthly_headcount(
        read_table(spark, root, "work_assignments"), read_table(spark, root, "facility_registry"), read_table(spark, root, "municipality_registry")
    ).withColumn("IDX", month_index("PERIODO")).cache()
    last = series.agg(F.max("IDX")).first()[0]
    ours, trend, inside, total = 0.0, 0.0, 0, 0
    for target in range(last - 5, last + 1):
        hist = series.where(F.col("IDX") < target).drop("IDX")
        actual = {r.CO_MUNICIPIO: r.PROFESSIONALS for r in series.where(F.col("IDX") == target).collect()}
        hist_rows = {}
        for r in hist.collect():
            hist_rows.setdefault(r.CO_MUNICIPIO, {})[r.PERIODO] = r.PROFESSIONALS
        months = sorted({p for m in hist_rows.values() for p in m})[-6:]
        for r in models.forecast_next(hist, 12).collect():
            a = actual.get(r.CO_MUNICIPIO, 0)
            ys = [hist_rows.get(r.CO_MUNICIPIO, {}).get(p, 0) for p in months]
            slope, intercept = np.polyfit(np.arange(-len(ys) + 1, 1), ys, 1)
            ours += abs(r.FORECAST - a)
            trend += abs(max(0.0, intercept + slope) - a)
            inside += r.LOW <= a <= r.HIGH
            total += 1
    assert ours <= trend
    assert inside >= 0.7 * total


def test_forecast_job_runs(spark, sf001):
    df = M.headcount_forecast(spark, sf001)
    assert df.count() > 0 and df.where(F.col("FORECAST") < 0).count() == 0


def test_entity_resolution_links_cards_and_name_with_place(spark):
    # made-up listings and assignments
    prof = spark.createDataFrame(
        [
            ("202401", "A1", "JOSÉ  DA SILVA", "700000000000001", "x"),
            ("202402", "A2", "jose da silva", "700000000000001", "x"),
            ("202402", "A3", "Jose da Silva", None, "x"),
            ("202401", "B1", "MARIA SOUZA", "700000000000009", "x"),
            ("202401", "C1", "JOSE DA SILVA", "000", "x"),
            ("202401", None, "NOBODY", None, "x"),
        ],
        "PERIODO string, CO_PROFISSIONAL_SUS string, NO_PROFISSIONAL string, CO_CNS string, DT_ATUALIZACAO string",
    )
    wa = spark.createDataFrame(
        [("202401", "F1", "A1"), ("202402", "F1", "A3"), ("202401", "F2", "C1"), ("202401", "F1", "B1")],
        "PERIODO string, CO_UNIDADE string, CO_PROFISSIONAL_SUS string",
    )
    got = {r.CO_PROFISSIONAL_SUS: (r.PERSON_ID, r.N_CODES) for r in models.resolve_professionals(prof, wa).collect()}
    assert got == {"A1": ("A1", 3), "A2": ("A1", 3), "A3": ("A1", 3), "B1": ("B1", 1), "C1": ("C1", 1)}


def test_entity_resolution_job_runs(spark, sf001):
    df = M.professional_entity_resolution(spark, sf001)
    n = spark.read.parquet(f"{sf001}/professional_registry.parquet").where("CO_PROFISSIONAL_SUS IS NOT NULL").select("CO_PROFISSIONAL_SUS").distinct().count()
    assert df.count() == n


def test_entity_resolution_keeps_different_people_apart(spark):
    # made-up listings: a placeholder card shared by two names, two namesakes
    # with cards of their own at one facility, and a third code without a card
    prof = spark.createDataFrame(
        [
            ("202401", "A1", "ANA LIMA", "000000000000000", "x"),
            ("202401", "A2", "RUI COSTA", "000000000000000", "x"),
            ("202401", "B1", "JOSE SILVA", "700000000000001", "x"),
            ("202401", "B2", "JOSE SILVA", "700000000000002", "x"),
            ("202401", "B3", "JOSE SILVA", None, "x"),
            ("202401", "C1", "EVA REIS", "700000000000003", "x"),
            ("202402", "C0", "Eva Reis", "999999999999999", "x"),
        ],
        "PERIODO string, CO_PROFISSIONAL_SUS string, NO_PROFISSIONAL string, CO_CNS string, DT_ATUALIZACAO string",
    )
    wa = spark.createDataFrame(
        [("202401", "F1", c) for c in ("A1", "A2", "B1", "B2", "B3", "C1", "C0")],
        "PERIODO string, CO_UNIDADE string, CO_PROFISSIONAL_SUS string",
    )
    got = {r.CO_PROFISSIONAL_SUS: (r.PERSON_ID, r.N_CODES) for r in models.resolve_professionals(prof, wa).collect()}
    assert got == {**{c: (c, 1) for c in ("A1", "A2", "B1", "B2", "B3")}, "C1": ("C0", 2), "C0": ("C0", 2)}
