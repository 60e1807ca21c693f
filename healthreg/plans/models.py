"""Model jobs: public-system flag imputation, facility clusters, municipal
headcount forecasts and professional entity resolution."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.functions.codes import flag
from healthreg.operators import models
from healthreg.plans._params import resolve_period
from healthreg.session import state_dir
from healthreg.sinks.tables import stage
from healthreg.sinks.versions import current, publish
from healthreg.sources.tables import read_month, read_table


def sus_flag_imputation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict the missing or unreadable public-system flags (and those of a
    fixed hold-out of known rows) with a model trained on the other known
    rows. Each run saves its model in a new folder under ``<out>/models``,
    with the month range it was trained on (``info`` in there)."""
    out = out or state_dir(spark, "sus_flag_model", root)
    assignments = read_table(spark, root, "work_assignments").select(
        "PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "IND_VINCULO", "TP_SUS_NAO_SUS", "DT_CARGA"
    )
    rows = stage(models.flag_rows(assignments, read_table(spark, root, "facility_registry")), "flag_rows")
    model, counts, prior = models.train_flag_model(rows)
    folder = f"{out}/models/{uuid.uuid4().hex}"
    models.save_flag_model(model, counts, prior, folder)
    train = rows.where(F.col("Y").isNotNull() & ~F.col("HOLDOUT"))
    info = train.agg(F.min("PERIODO").alias("FIRST_PERIOD"), F.max("PERIODO").alias("LAST_PERIOD"), F.count(F.lit(1)).alias("TRAINING_ROWS"))
    info.select(
        "*", F.lit(prior).alias("PRIOR_S_SHARE"), F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).alias("TRAINED_AT")
    ).write.parquet(f"{folder}/info")
    return models.impute_flags(rows, model, counts, prior)


SCORING_STARTS = dt.datetime(2024, 7, 1)


def sus_flag_scoring(spark: SparkSession, root: str, cutoff: dt.datetime = SCORING_STARTS, out: str | None = None) -> DataFrame:
    """Score the rows that arrived from ``cutoff`` on with a saved flag model.

    The first run learns from the known flags of earlier rows and saves the
    model under ``<out>/models``; every run loads it from there, so later rows
    never change it and no training row is read for scoring."""
    out = out or state_dir(spark, f"sus_flag_scoring_{cutoff:%Y%m%d%H%M%S}", root)
    columns = ("PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "DT_CARGA")
    assignments, starts = read_table(spark, root, "work_assignments"), F.to_timestamp_ntz(F.lit(cutoff.isoformat(" ")))
    if not current(spark, f"{out}/models"):
        found = flag("TP_SUS_NAO_SUS")
        known = assignments.where((F.col("DT_CARGA") < starts) & found.isin("S", "N")).withColumn("Y", (found == "S").cast("double"))
        saved = uuid.uuid4().hex
        models.save_flag_model(*models.fit_flag_model(known, models.OWN_COLUMNS), f"{out}/models/{saved}")
        publish(spark, f"{out}/models", {"": saved})
    model = models.load_flag_model(spark, f"{out}/models/{current(spark, f'{out}/models')['']}")
    arrived = assignments.where(F.col("DT_CARGA") >= starts).select(*columns, "IND_VINCULO")
    return models.predict_flags(arrived, *model).select(*columns, "PREDICTED")


def facility_service_clusters(spark: SparkSession, root: str, period: str | None = None, k: int = 8) -> DataFrame:
    """Cluster the month's facilities by their mix of services and occupation groups."""
    period = resolve_period(spark, root, "work_assignments", period)
    feats = models.facility_features(read_month(spark, root, "facility_services", period), read_month(spark, root, "work_assignments", period))
    _, assigned = models.cluster_facilities(feats, k)
    sizes = assigned.groupBy("CLUSTER").agg(F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    return assigned.join(sizes, "CLUSTER").select("CO_UNIDADE", F.lit(period).alias("PERIODO"), F.col("CLUSTER").cast("int"), "CLUSTER_SIZE")


def headcount_forecast(spark: SparkSession, root: str, window: int = 12) -> DataFrame:
    """Next month's professionals per state 35 municipality, with an interval."""
    series = models.monthly_headcount(
        read_table(spark, root, "work_assignments"), read_table(spark, root, "facility_registry"), read_table(spark, root, "municipality_registry")
    )
    names = read_table(spark, root, "municipality_registry").groupBy("CO_MUNICIPIO").agg(F.min("NO_MUNICIPIO").alias("NO_MUNICIPIO"))
    return models.forecast_next(series, window).join(names, "CO_MUNICIPIO", "left").select(
        "CO_MUNICIPIO", "NO_MUNICIPIO", "FORECAST_PERIOD", "LAST_VALUE", "FORECAST", "LOW", "HIGH"
    )


def professional_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Group professional codes that belong to the same person."""
    return models.resolve_professionals(read_table(spark, root, "professional_registry"), read_table(spark, root, "work_assignments"))
