"""Tables that change in one step.

Rows are always written to new folders, ``VERSION=<id>`` under the table or
under one of its parts (``PERIODO=202403``, say). A version is a small file that
names the folder of every part, and the newest such file tells readers what the
table holds. It is put in place last, so a write that fails leaves the table as
it was, and no reader sees half a change.

Folders of earlier versions stay for readers that still use them; a retention
rule of the storage may expire them. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from healthreg.sinks.files import file_system

VERSIONS = "_versions"


def current(spark: SparkSession, table: str) -> dict[str, str | None]:
    """Version by part; None for a part without rows. A table written whole has
    one part, named by its label."""
    fs, folder = file_system(spark, f"{table}/{VERSIONS}")
    if not fs.exists(folder):
        return {}
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    published = [name for name in names if name.endswith(".json")]
    if not published:
        return {}
    stream = fs.open(file_system(spark, f"{table}/{VERSIONS}/{published[-1]}")[1])
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, table: str, parts: dict[str, str | None]) -> None:
    """Make ``parts`` the table's newest version."""
    fs, folder = file_system(spark, f"{table}/{VERSIONS}")
    fs.mkdirs(folder)
    numbers = [int(s.getPath().getName()[:-5]) for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json")]
    written = file_system(spark, f"{table}/{VERSIONS}/.{uuid.uuid4().hex}")[1]
    stream = fs.create(written, False)
    stream.write(bytearray(json.dumps(parts).encode("utf-8")))
    stream.close()
    target = file_system(spark, f"{table}/{VERSIONS}/{max(numbers, default=0) + 1:09d}.json")[1]
    if fs.exists(target) or not fs.rename(written, target):
        raise RuntimeError(f"another writer changed {table}; nothing was replaced")


def version_folder(table: str, version: str) -> str:
    """Where a table written whole keeps the rows of ``version``."""
    return f"{table}/VERSION={version}"


def replace_table(df: DataFrame, table: str, label: str = "") -> str:
    """Replace all rows of ``table``; returns the folder that holds them.
    ``label`` says what they are, such as their month."""
    version = uuid.uuid4().hex
    df.write.parquet(version_folder(table, version))
    publish(df.sparkSession, table, {label: version})
    return version_folder(table, version)


def replace_parts(df: DataFrame, table: str, column: str, values: list[str]) -> None:
    """Replace the parts ``values`` of ``table``, told apart by ``column``, and
    keep the others. A value without rows in ``df`` leaves an empty part. Rows
    are written by the tasks that made them, so a part gets a file from each."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    rows = df.where(F.col(column).isin(values)).withColumn("VERSION", F.lit(version))
    rows.write.mode("append").partitionBy(column, "VERSION").parquet(table)
    written = {v: version if file_exists(spark, table, column, v, version) else None for v in values}
    publish(spark, table, current(spark, table) | written)


def file_exists(spark: SparkSession, table: str, column: str, value: str, version: str) -> bool:
    """Whether a write of ``version`` gave the part ``value`` any rows."""
    fs, folder = file_system(spark, f"{table}/{column}={value}/VERSION={version}")
    return bool(fs.exists(folder))


def read_version(spark: SparkSession, table: str, schema: StructType, column: str | None = None) -> DataFrame:
    """The table's newest version, by default one written whole. With
    ``column``, the parts that it tells apart; filters on it skip whole parts."""
    parts = {value: version for value, version in current(spark, table).items() if version}
    if not parts:
        return spark.createDataFrame([], schema)
    if column is None:
        return spark.read.schema(schema).parquet(*(version_folder(table, v) for v in parts.values()))
    folders = [f"{table}/{column}={value}/VERSION={version}" for value, version in parts.items()]
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)
