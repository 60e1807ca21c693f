"""Curated CSV output: one folder per table and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) of a path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def curated_path(root: str, name: str, period: str) -> str:
    """Folder of one period's curated output: ``{root}/{name}_{period}``."""
    return f"{root.rstrip('/')}/{name}_{period}"


def write_curated(df: DataFrame, root: str, name: str, period: str, single_file: bool = False) -> str:
    """Replace one period's curated output with comma CSV and a header.

    Other periods live in other folders and are untouched. Text is written
    the way CSV loaders expect: quotes doubled, NULL as an empty field, outer
    white space trimmed (Spark's default for CSV output). By default the
    write is parallel, one file per partition; ``single_file`` gathers the
    rows into one task and names the file ``{name}_{period}.csv``, the shape
    a bulk loader reading one file wants. Returns the folder (or the file).
    """
    folder = curated_path(root, name, period)
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(folder)
    if not single_file:
        return folder
    fs, p = file_system(df.sparkSession, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    target = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"{name}_{period}.csv")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not name the curated file {target.toString()}")
    return target.toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def clustered_for_write(df: DataFrame, columns: list[str], files_per_value: int | None = None) -> DataFrame:
    """Arrange rows so that a write partitioned by ``columns`` produces about
    ``files_per_value`` files per folder instead of one file per task and
    folder.

    Rows are range-partitioned on the partition columns plus a hash salt over
    all columns, so a task writes into one folder and a large folder is still
    spread over several tasks (one value holding a third of the rows does not
    end up in one task).
    """
    spark = df.sparkSession
    if files_per_value is None:
        files_per_value = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) // 8)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_value))
    return df.withColumn("_salt", salt).repartitionByRange(*columns, "_salt").drop("_salt")
