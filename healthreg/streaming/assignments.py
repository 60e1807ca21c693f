"""Streaming jobs over work assignments as they reach the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.operators import curate
from healthreg.operators.history import dedup_records
from healthreg.operators.quality import month_close
from healthreg.session import state_dir
from healthreg.sinks.files import path_exists
from healthreg.sinks.versions import replace_table
from healthreg.sources.tables import read_table
from healthreg.streaming.common import read_log, run_available, run_batches, table_stream, write_log

RECORD_COLUMNS = (
    "PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "IND_VINCULO",
    "QT_CARGA_HORARIA_AMBULATORIAL", "QT_CARGA_HORARIA_OUTROS", "QT_CARGA_HOR_HOSP_SUS", "DT_ATUALIZACAO",
)

ARRIVAL_COUNTS_SCHEMA = "WINDOW_START timestamp_ntz, PERIODO string, ROWS long, PROFESSIONALS long"

CURATED_STREAM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in curate.WORKFORCE_COLUMNS] + [T.StructField("PERIODO", T.StringType())]
)


def assignment_stream_curate(
    spark: SparkSession, root: str, out: str | None = None, state: int = 35, max_files: int | None = None
) -> DataFrame:
    """Curate arriving assignments against the static registry tables and
    append them to a table partitioned by month; returns the table.

    Each row is joined with the in-state facilities, occupations and
    professionals of its own month (stream-static inner joins on exact
    text), so the result does not depend on batch boundaries. The file sink
    commits each batch exactly once.
    """
    out = out or state_dir(spark, "assignment_stream_curate", root)
    keys = ("PERIODO",)
    fac = curate.facility_municipality(read_table(spark, root, "facility_registry"), read_table(spark, root, "municipality_registry"), state, keys)
    curated = curate.workforce(
        curate.at_places_of(table_stream(spark, root, "work_assignments", max_files), fac),
        fac,
        read_table(spark, root, "occupation_codes"),
        read_table(spark, root, "professional_registry"),
        keys,
    )
    writer = curated.writeStream.format("parquet").outputMode("append").partitionBy("PERIODO").option("path", f"{out}/data")
    run_available(writer, f"{out}/_checkpoint")
    return spark.read.schema(CURATED_STREAM_SCHEMA).parquet(f"{out}/data").select("PERIODO", *curate.WORKFORCE_COLUMNS)


def assignment_dedup_stream(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pass each assignment record on once, at its first arrival; later
    copies (exact repeats or re-sends) are dropped. Returns the sink.

    Micro-batches are kept as they arrive (``<out>/received``). Records go to the
    sink after all files at hand have been read, so the order of the files within
    a run does not matter. What the sink holds is never changed: a copy that
    reaches a later run is dropped, also if it carries an earlier arrival.
    """
    out = out or state_dir(spark, "assignment_dedup_stream", root)
    data, received = f"{out}/data", f"{out}/received"
    schema = read_table(spark, root, "work_assignments").schema
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    run_batches(
        table_stream(spark, root, "work_assignments", max_files),
        lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{received}/BATCH_ID={batch_id}"),
        f"{out}/_checkpoint",
    )
    # A month's part of the sink is named for the newest batch that it covers.
    covered = read_log(spark, data, ddl).groupBy("PERIODO").agg(F.max("BATCH_ID").alias("COVERED"))
    waiting = read_log(spark, received, ddl).join(F.broadcast(covered), "PERIODO", "left").where("COVERED is null or BATCH_ID > COVERED")
    months = {month: newest for month, newest in waiting.groupBy("PERIODO").agg(F.max("BATCH_ID")).collect()}
    if months:
        columns = (*RECORD_COLUMNS, "DT_CARGA")
        fresh = waiting.select(*columns, F.lit(False).alias("SEEN"))
        seen = read_log(spark, data, ddl).where(F.col("PERIODO").isin(list(months))).select(*columns, F.lit(True).alias("SEEN"))
        records = dedup_records(fresh.unionByName(seen), marks=["SEEN"])
        write_log(records.where("not SEEN").drop("SEEN"), data, max(months.values()), partition=("PERIODO",))
    return read_log(spark, data, ddl).select(*schema.names)


def _keyed_counts(batch: DataFrame, batch_id: int, out: str, keys: Sequence[str], member: str, month_col: str) -> None:
    """Upsert per-key counts of rows and distinct members for one batch.

    Logs: row counts per key, and (key, member) pairs first seen in this
    batch. The result table (partitioned by month) is recomputed from the
    logs for the months this batch touched and swapped in.
    """
    spark = batch.sparkSession
    keys = list(keys)
    key_ddl = ", ".join(f"{k} {t}" for k, t in batch.select(*keys).dtypes)
    member_ddl = f"{member} string"
    rows = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("ROWS"))
    write_log(rows, f"{out}/rows", batch_id, partition=(month_col,))
    pairs = batch.where(F.col(member).isNotNull()).select(*keys, member).distinct()
    months = [r[0] for r in rows.select(month_col).distinct().collect()]
    seen = read_log(spark, f"{out}/pairs", f"{key_ddl}, {member_ddl}", before=batch_id).where(F.col(month_col).isin(months))
    write_log(pairs.join(seen.drop("BATCH_ID"), [*keys, member], "left_anti"), f"{out}/pairs", batch_id, partition=(month_col,))
    all_rows = read_log(spark, f"{out}/rows", f"{key_ddl}, ROWS long", upto=batch_id).where(F.col(month_col).isin(months))
    all_pairs = read_log(spark, f"{out}/pairs", f"{key_ddl}, {member_ddl}", upto=batch_id).where(F.col(month_col).isin(months))
    result = all_rows.groupBy(*keys).agg(F.sum("ROWS").alias("ROWS")).join(
        all_pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("MEMBERS")), keys, "left"
    ).withColumn("MEMBERS", F.coalesce("MEMBERS", F.lit(0)))
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(month_col).parquet(f"{out}/result")


def facility_headcount_stream(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Live rows and distinct professionals per facility and month, kept in
    a table upserted by facility and month as assignments arrive."""
    out = out or state_dir(spark, "facility_headcount_stream", root)
    stream = table_stream(spark, root, "work_assignments", max_files).where(F.col("CO_UNIDADE").isNotNull())
    run_batches(
        stream,
        lambda b, i: _keyed_counts(b, i, out, ("CO_UNIDADE", "PERIODO"), "CO_PROFISSIONAL_SUS", "PERIODO"),
        f"{out}/_checkpoint",
    )
    if not path_exists(spark, f"{out}/result"):
        return spark.createDataFrame([], "CO_UNIDADE string, PERIODO string, ROWS long, PROFESSIONALS long")
    res = spark.read.schema("CO_UNIDADE string, ROWS long, MEMBERS long, PERIODO string").parquet(f"{out}/result")
    return res.select("CO_UNIDADE", "PERIODO", "ROWS", F.col("MEMBERS").alias("PROFESSIONALS"))


def arrival_counts_stream(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily arrival counts per snapshot month: rows and distinct
    professionals per calendar day of DT_CARGA.

    Days that are over, because a later one has arrivals, are published in the
    versioned table ``<out>/closed_days``, and again whenever rows fall into them
    later. The returned counts include the day that is still open."""
    out = out or state_dir(spark, "arrival_counts_stream", root)
    stream = table_stream(spark, root, "work_assignments", max_files).withColumn(
        "WINDOW_START", F.date_trunc("day", F.col("DT_CARGA")).cast("timestamp_ntz")
    )
    run_batches(
        stream,
        lambda b, i: _keyed_counts(b, i, out, ("WINDOW_START", "PERIODO"), "CO_PROFISSIONAL_SUS", "PERIODO"),
        f"{out}/_checkpoint",
    )
    if not path_exists(spark, f"{out}/result"):
        return spark.createDataFrame([], ARRIVAL_COUNTS_SCHEMA)
    res = spark.read.schema("WINDOW_START timestamp_ntz, ROWS long, MEMBERS long, PERIODO string").parquet(f"{out}/result")
    counts = res.select("WINDOW_START", "PERIODO", "ROWS", F.col("MEMBERS").alias("PROFESSIONALS"))
    open_day = counts.agg(F.max("WINDOW_START")).first()[0]
    replace_table(counts.where(F.col("WINDOW_START") < F.lit(open_day).cast("timestamp_ntz")), f"{out}/closed_days")
    return counts


def month_close_stream(
    spark: SparkSession, root: str, grace_days: int = 7, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Close each month once the arrival clock passes its close plus the
    grace period, emitting its on-time row count once.

    A row is late when it reached the landing zone after its month's close, or
    when it reaches this stream after its month was emitted; late rows go to
    ``<out>/late`` and are only counted there. Months are emitted to
    ``<out>/closed`` after all files at hand have been read, so the order of the
    files within a run does not matter.

    Returns one row per month seen, open months with their count so far.
    """
    out = out or state_dir(spark, "month_close_stream", root)
    close = month_close() + F.expr(f"INTERVAL {int(grace_days)} DAYS")
    emitted = "PERIODO string, ON_TIME_ROWS long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        closed = [r[0] for r in read_log(batch.sparkSession, f"{out}/closed", emitted).select("PERIODO").distinct().collect()]
        judged = batch.withColumn("LATE", (F.col("DT_CARGA") > close) | F.col("PERIODO").isin(closed))
        write_log(judged.where("LATE").drop("LATE"), f"{out}/late", batch_id)
        counts = judged.groupBy("PERIODO").agg(
            F.count_if(~F.col("LATE")).alias("ON_TIME_ROWS"), F.count_if("LATE").alias("LATE_ROWS"), F.max("DT_CARGA").alias("CLOCK")
        )
        write_log(counts, f"{out}/counts", batch_id)

    run_batches(table_stream(spark, root, "work_assignments", max_files), handle, f"{out}/_checkpoint")
    counts = read_log(spark, f"{out}/counts", "PERIODO string, ON_TIME_ROWS long, LATE_ROWS long, CLOCK timestamp_ntz")
    months = counts.groupBy("PERIODO").agg(F.sum("ON_TIME_ROWS").alias("ON_TIME_ROWS"), F.sum("LATE_ROWS").alias("LATE_ROWS"))
    closed = read_log(spark, f"{out}/closed", emitted)
    clock, runs = counts.agg(F.max("CLOCK")).first()[0], closed.agg(F.max("BATCH_ID")).first()[0]
    if clock is not None:
        due = months.where(F.lit(clock).cast("timestamp_ntz") > close).join(closed, "PERIODO", "left_anti")
        write_log(due.select("PERIODO", "ON_TIME_ROWS"), f"{out}/closed", 0 if runs is None else runs + 1)
    return months


# SQL stating the final results of the jobs above.

FACILITY_HEADCOUNT_STREAM_SQL = """
SELECT CO_UNIDADE, PERIODO, count(*) AS ROWS, count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS
FROM work_assignments WHERE CO_UNIDADE IS NOT NULL GROUP BY 1, 2
"""

ARRIVAL_COUNTS_STREAM_SQL = """
SELECT date_trunc('day', DT_CARGA) AS WINDOW_START, PERIODO, count(*) AS ROWS, count(DISTINCT CO_PROFISSIONAL_SUS) AS PROFESSIONALS
FROM work_assignments GROUP BY 1, 2
"""

MONTH_CLOSE_STREAM_SQL = """
WITH r AS (SELECT PERIODO, DT_CARGA <= strptime(PERIODO || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY AS on_time
           FROM work_assignments)
SELECT PERIODO, count(*) FILTER (WHERE on_time) AS ON_TIME_ROWS, count(*) FILTER (WHERE NOT on_time) AS LATE_ROWS
FROM r GROUP BY PERIODO
"""
