"""Typed serving tables in the Spark catalog.

A table is declared from its contract (``CREATE TABLE ... USING parquet``)
and replaced all or nothing: rows are validated, typed and written to a new
folder, and only then does the catalog point the table there. A failure at any
step leaves the target's rows as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.session import checkpoint_root
from healthreg.sinks import versions
from healthreg.sinks.contracts import TableContract, bind, check_identifier, conform, count_violating_rows
from healthreg.sources.delimited import NULL_MARKER


class MalformedRows(ValueError):
    """Raised when a delimited file has rows whose field count differs from
    the table's; the target is untouched."""

    def __init__(self, path: str, rows: int):
        super().__init__(f"{rows} row(s) of {path} do not have the table's number of fields; nothing was loaded")
        self.path = path
        self.rows = rows


class SchemaViolation(ValueError):
    """Raised when rows do not fit a serving schema; the target is untouched."""

    def __init__(self, table: str, rows: int):
        super().__init__(f"{rows} row(s) violate the schema of {table}; the table was not changed")
        self.table = table
        self.rows = rows


def create_table(spark: SparkSession, table: str, contract: TableContract, location: str | None = None) -> None:
    """Declare ``table`` from ``contract`` unless it exists. The versions of its
    rows live under ``location``, by default under the warehouse folder; a
    session whose catalog does not know the table finds the newest one there."""
    check_identifier(table)
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table.lower()}"
    newest = next(iter(versions.current(spark, location).values()), None)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({contract.ddl}) USING parquet "
        f"LOCATION {_quoted(versions.version_folder(location, newest or 'none'))}"
    )


def _quoted(path: str) -> str:
    if "'" in path:
        raise ValueError(f"location may not contain a quote: {path!r}")
    return f"'{path}'"


def versions_of(spark: SparkSession, table: str) -> str:
    """The folder that holds the versions of a catalog table's rows; a table
    declared elsewhere gets one beside its own folder."""
    check_identifier(table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"].rstrip("/")
    parent, name = location.rsplit("/", 1)
    return parent if name.startswith("VERSION=") else f"{location}.versions"


def loaded_label(spark: SparkSession, table: str) -> str | None:
    """What the rows of ``table`` were labelled with when they were loaded."""
    if not spark.catalog.tableExists(table):
        return None
    return next(iter(versions.current(spark, versions_of(spark, table))), None)


def describe(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """(position, column, type) of a catalog table."""
    check_identifier(table)
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(spark.table(table).schema.fields)]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a written table under the checkpoint folder and
    return a frame over it. This cuts the lineage, so a later step reads
    stable files instead of recomputing the joins."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/healthreg/staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_checked(spark: SparkSession, rows: DataFrame, table: str, contract: TableContract, label: str = "") -> DataFrame:
    """Replace all rows of ``table`` with ``rows``, which fit ``contract``: they
    are written beside the current ones, and then the table is pointed to them."""
    folder = versions.replace_table(conform(rows, contract), versions_of(spark, table), label)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(folder)}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_contents(spark: SparkSession, text_rows: DataFrame, table: str, contract: TableContract) -> DataFrame:
    """Replace all rows of ``table`` with ``text_rows`` typed by ``contract``.

    ``text_rows`` is bound by position. Any violating row raises
    :class:`SchemaViolation` before the table is touched. The table's
    definition is kept.
    """
    check_identifier(table)
    staged_text = stage(bind(text_rows, contract), f"{contract.name.lower()}-text")
    bad = count_violating_rows(staged_text, contract)
    if bad:
        raise SchemaViolation(table, bad)
    return load_checked(spark, staged_text, table, contract)


def read_csv_rows(spark: SparkSession, path: str, contract: TableContract, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Rows of a delimited file with a header, bound to ``contract`` by
    position (header names are ignored), as text, staged.

    An unquoted empty field is NULL and a quoted empty field the empty text.
    A row with too few or too many fields raises :class:`MalformedRows`; the
    check runs on the staged copy with every column present, so column
    pruning cannot hide a bad row.
    """
    schema = ", ".join(f"`{n}` string" for n in contract.names) + ", _corrupt_record string"
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(path)
    )
    staged = stage(raw, f"{contract.name.lower()}-csv")
    bad = staged.where(F.col("_corrupt_record").isNotNull()).count()
    if bad:
        raise MalformedRows(path, bad)
    return staged.drop("_corrupt_record")


def load_csv(spark: SparkSession, path: str, table: str, contract: TableContract, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Bulk-load a delimited file into ``table`` by position, replacing all
    its rows; malformed or violating rows fail the load before the table is
    touched."""
    return replace_contents(spark, read_csv_rows(spark, path, contract, sep, encoding), table, contract)
