"""Models over the registry: flag imputation, facility clusters, headcount
forecasts and professional entity resolution. Training and scoring run as
Spark jobs (Spark ML estimators over features built with DataFrame
operations); nothing is collected to the driver but model coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthreg.functions.codes import flag
from healthreg.functions.names import name_key
from healthreg.functions.periods import month_index, period_from_index
from healthreg.operators import curate
from healthreg.operators.graph import components
from healthreg.operators.skew import aggregate_for_join

# Families of columns whose observed flag rates feed the imputation model.
ENCODED = ("CO_PROFISSIONAL_SUS", "CO_CBO", "CO_UNIDADE", "IND_VINCULO", "TP_UNIDADE")
# Those of them that an assignment row holds itself.
OWN_COLUMNS = ENCODED[:4]
PRIOR_WEIGHT = 2.0


def flag_rows(assignments: DataFrame, facilities: DataFrame) -> DataFrame:
    """Assignment rows with their readable flag (``Y`` = 1 for 'S', 0 for
    'N', NULL otherwise), the hold-out mark and the facility type of the
    month (first listed type, so nothing multiplies)."""
    ftype = facilities.groupBy("PERIODO", "CO_UNIDADE").agg(F.min("TP_UNIDADE").alias("TP_UNIDADE"))
    f = flag("TP_SUS_NAO_SUS")
    micros = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col("DT_CARGA"))
    rows = assignments.join(ftype, ["PERIODO", "CO_UNIDADE"], "left").withColumn(
        "Y", F.when(f == "S", 1.0).when(f == "N", 0.0)
    )
    return rows.withColumn("HOLDOUT", F.col("Y").isNotNull() & (F.pmod(micros, F.lit(10)) == 0))


def flag_counts(train: DataFrame, encoded: Sequence[str] = ENCODED) -> dict[str, DataFrame]:
    """Per encoded family: 'S' count and row count of each value, from the
    training rows, each standing for ``N`` equal ones. They are one row per value, so they are cached (and
    recomputed if an executor is lost) and shared by training and scoring."""
    return {
        c: aggregate_for_join(train.where(F.col(c).isNotNull()), c, F.sum(F.col("Y") * F.col("N")).alias("s_" + c), F.sum("N").alias("n_" + c)).cache()
        for c in encoded
    }


def _encode(rows: DataFrame, counts: dict[str, DataFrame], prior: float, leave_one_out: bool) -> DataFrame:
    """Add one smoothed log-odds column per encoded family."""
    out = rows
    for c in counts:
        out = out.join(counts[c], c, "left")
        s = F.coalesce(F.col("s_" + c), F.lit(0.0))
        n = F.coalesce(F.col("n_" + c), F.lit(0.0))
        if leave_one_out:
            # the row's own flag is in its counts only when its key is set
            own = F.col("n_" + c).isNotNull()
            s = s - F.when(own, F.col("Y")).otherwise(0.0)
            n = n - F.when(own, 1.0).otherwise(0.0)
        p = (s + F.lit(PRIOR_WEIGHT * prior)) / (n + F.lit(PRIOR_WEIGHT))
        out = out.withColumn("e_" + c, F.log(p / (F.lit(1.0) - p))).drop("s_" + c, "n_" + c)
    return out


def train_flag_model(rows: DataFrame) -> tuple[PipelineModel, dict[str, DataFrame], float]:
    """Fit the imputation model on known, non-hold-out rows. Returns the
    model, the per-family flag counts and the prior share of 'S'."""
    return fit_flag_model(rows.where(F.col("Y").isNotNull() & ~F.col("HOLDOUT")), ENCODED)


def fit_flag_model(known: DataFrame, encoded: Sequence[str]) -> tuple[PipelineModel, dict[str, DataFrame], float]:
    """Fit a model on rows with a known flag ``Y`` by the columns ``encoded``.

    Most assignments are listed again every month. Rows that are equal in these
    columns have the same features, so they are trained on once, with their
    number as weight."""
    train = known.groupBy(*encoded, "Y").agg(F.count(F.lit(1)).alias("N")).cache()
    prior = train.agg(F.sum(F.col("Y") * F.col("N")) / F.sum("N")).first()[0]
    counts = flag_counts(train, encoded)
    features = _encode(train, counts, prior, leave_one_out=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["e_" + c for c in encoded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="Y", weightCol="N", maxIter=500, tol=1e-6, regParam=1e-4),
    ])
    model = pipe.fit(features)
    for df in counts.values():
        df.count()  # kept from here on, without the training rows
    train.unpersist()
    return model, counts, prior


def save_flag_model(model: PipelineModel, counts: dict[str, DataFrame], prior: float, folder: str) -> None:
    """Save all that scoring needs: the regression and what it encodes values by."""
    model.save(f"{folder}/regression")
    for c, df in counts.items():
        df.write.parquet(f"{folder}/counts/{c}")
    spark = next(iter(counts.values())).sparkSession
    spark.createDataFrame([(prior, list(counts))], "PRIOR double, ENCODED array<string>").write.parquet(f"{folder}/encoding")


def load_flag_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict[str, DataFrame], float]:
    """A saved flag model."""
    prior, encoded = spark.read.parquet(f"{folder}/encoding").first()
    return PipelineModel.load(f"{folder}/regression"), {c: spark.read.parquet(f"{folder}/counts/{c}") for c in encoded}, prior


def predict_flags(rows: DataFrame, model: PipelineModel, counts: dict[str, DataFrame], prior: float) -> DataFrame:
    """``rows`` with ``PREDICTED``, 'S' or 'N', which no other row and no flag
    of theirs has a part in."""
    scored = model.transform(_encode(rows, counts, prior, leave_one_out=False))
    return scored.select(*rows.columns, F.when(F.col("prediction") >= 0.5, "S").otherwise("N").alias("PREDICTED"))


def impute_flags(rows: DataFrame, model: PipelineModel, counts: dict[str, DataFrame], prior: float) -> DataFrame:
    """Predict 'S' or 'N' for rows with an unknown flag and hold-out rows."""
    targets = rows.where(F.col("Y").isNull() | F.col("HOLDOUT"))
    return predict_flags(targets, model, counts, prior).select(
        "PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "DT_CARGA", "HOLDOUT", "PREDICTED"
    )


def facility_features(services: DataFrame, assignments: DataFrame) -> DataFrame:
    """One token set per facility: services offered and occupation groups
    (first two characters of the code) of its staff. Sets are built with a
    map-side combined aggregate and are bounded by the service catalogue and
    the occupation groups, however many rows a facility has."""
    s = services.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_SERVICO").isNotNull()).select(
        "CO_UNIDADE", F.concat(F.lit("S:"), "CO_SERVICO").alias("TOKEN")
    )
    o = assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_CBO").isNotNull()).select(
        "CO_UNIDADE", F.concat(F.lit("O:"), F.substring("CO_CBO", 1, 2)).alias("TOKEN")
    )
    return s.unionByName(o).groupBy("CO_UNIDADE").agg(F.array_sort(F.collect_set("TOKEN")).alias("TOKENS"))


def cluster_facilities(features: DataFrame, k: int = 8, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """K-means over L2-normalised token presence vectors (the facility's mix
    of services and occupation groups). Returns the model and the assignment."""
    pipe = Pipeline(stages=[
        CountVectorizer(inputCol="TOKENS", outputCol="counts", minDF=1.0, binary=True),
        Normalizer(inputCol="counts", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="CLUSTER", k=k, seed=seed, maxIter=40),
    ])
    model = pipe.fit(features)
    out = model.transform(features)
    return model, out


def monthly_headcount(assignments: DataFrame, facilities: DataFrame, municipalities: DataFrame, state: int = 35) -> DataFrame:
    """Distinct professionals per state municipality and month, through the
    in-state facilities of each month."""
    fac = curate.facility_municipality(facilities, municipalities, state, keys=("PERIODO",)).select(
        "PERIODO", "CO_UNIDADE", "CO_MUNICIPIO"
    ).distinct()
    a = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).select("PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS")
    return a.join(fac, ["PERIODO", "CO_UNIDADE"]).groupBy("CO_MUNICIPIO", "PERIODO").agg(
        F.count_distinct("CO_PROFISSIONAL_SUS").alias("PROFESSIONALS")
    )


def forecast_next(series: DataFrame, window: int = 12, z: float = 1.96) -> DataFrame:
    """Next month's value per municipality with an interval.

    The forecast is the last observed month (a random-walk forecast): on
    held-out months of these series it beat least-squares trends, drift and
    exponential smoothing. ``LOW``/``HIGH`` span ``z`` standard deviations of
    the month-to-month changes over the last ``window`` months (months
    without rows count as 0), floored at 0. Each municipality's window is a
    dense grid built by expanding its month range, so the lag runs over at
    most ``window`` rows per municipality.
    """
    idx = series.withColumn("IDX", month_index("PERIODO"))
    last = idx.agg(F.max("IDX")).first()[0]
    recent = idx.where(F.col("IDX") > F.lit(last - window)).select("CO_MUNICIPIO", "IDX", "PROFESSIONALS")
    grid = recent.select("CO_MUNICIPIO").distinct().select(
        "CO_MUNICIPIO", F.explode(F.sequence(F.lit(last - window + 1), F.lit(last))).alias("IDX")
    )
    dense = grid.join(recent, ["CO_MUNICIPIO", "IDX"], "left").withColumn(
        "Y", F.coalesce(F.col("PROFESSIONALS"), F.lit(0)).cast("double")
    )
    change = F.col("Y") - F.lag("Y").over(Window.partitionBy("CO_MUNICIPIO").orderBy("IDX"))
    stats = dense.withColumn("D", change).groupBy("CO_MUNICIPIO").agg(
        F.max(F.when(F.col("IDX") == F.lit(last), F.col("Y"))).alias("LAST"),
        F.coalesce(F.stddev_samp("D"), F.lit(0.0)).alias("SD"),
    )
    return stats.select(
        "CO_MUNICIPIO",
        period_from_index(F.lit(last + 1)).alias("FORECAST_PERIOD"),
        F.col("LAST").cast("long").alias("LAST_VALUE"),
        F.col("LAST").alias("FORECAST"),
        F.round(F.greatest(F.lit(0.0), F.col("LAST") - F.lit(z) * F.col("SD")), 2).alias("LOW"),
        F.round(F.col("LAST") + F.lit(z) * F.col("SD"), 2).alias("HIGH"),
    )


def resolve_professionals(professionals: DataFrame, assignments: DataFrame) -> DataFrame:
    """Group professional codes that belong to one person.

    Codes that share a health card number are one person. A card number has 15
    digits that are not all the same; the others are placeholders and say
    nothing. Codes without a card are linked with each other when they share a
    name (accents, case and spacing ignored) and have worked at the same
    facility. Such a group joins the person with a card who has that name there,
    unless there are several: then the name alone cannot tell who it is. Codes
    with different cards are therefore never joined by name.

    Links are kept as bipartite (code, evidence) edge lists and grouped with
    connected components, so no list of code pairs is ever formed.
    """
    p = professionals.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).withColumnRenamed("CO_PROFISSIONAL_SUS", "CODE")
    cards = p.where(F.col("CO_CNS").rlike(r"^[0-9]{15}$") & ~F.col("CO_CNS").rlike(r"^(.)\1*$"))
    holders = components(cards.select("CODE", F.col("CO_CNS").alias("EVIDENCE")).distinct(), node="CODE", via="EVIDENCE").select(
        "CODE", F.col("COMPONENT").alias("PERSON")
    )
    names = p.select("CODE", name_key("NO_PROFISSIONAL").alias("K")).where(F.col("K") != "").distinct()
    worked = assignments.where(F.col("CO_UNIDADE").isNotNull()).select(F.col("CO_PROFISSIONAL_SUS").alias("CODE"), "CO_UNIDADE").distinct()
    seen = names.join(worked, "CODE").select("CODE", F.concat(F.lit("name:"), "K", F.lit("@"), "CO_UNIDADE").alias("EVIDENCE"))
    alone = p.select("CODE", F.concat(F.lit("self:"), "CODE").alias("EVIDENCE")).distinct()
    others = seen.unionByName(alone).join(holders, "CODE", "left_anti")
    groups = components(others, node="CODE", via="EVIDENCE").select("CODE", F.col("COMPONENT").alias("GROUP"))
    namesakes = seen.join(holders, "CODE").groupBy("EVIDENCE").agg(F.min("PERSON").alias("LOW"), F.max("PERSON").alias("HIGH"))
    known = others.join(namesakes, "EVIDENCE").join(groups, "CODE").groupBy("GROUP").agg(F.min("LOW").alias("LOW"), F.max("HIGH").alias("HIGH"))
    joined = groups.join(known.where("LOW = HIGH"), "GROUP", "left").select("CODE", F.coalesce("LOW", "GROUP").alias("PERSON"))
    people = holders.unionByName(joined)
    sizes = people.groupBy("PERSON").agg(F.min("CODE").alias("PERSON_ID"), F.count(F.lit(1)).alias("N_CODES"))
    return people.join(sizes, "PERSON").select(F.col("CODE").alias("CO_PROFISSIONAL_SUS"), "PERSON_ID", "N_CODES")
