"""Delimited text files: the registry's ``;`` files and comma files with a header.

Every column is read as text, named by the header; nothing is inferred, so
codes keep their leading zeros. Quotes are escaped by doubling (``""``),
the convention of the files the registry delivers and of SQL bulk loaders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.sources.records import read_records

# A marker that never occurs in text: used as the null token so that a quoted
# empty field ("") reads as '' while an unquoted empty field reads as NULL.
NULL_MARKER = "\u0000"


def with_line_breaks(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Names of the files that hold a line break inside quotes. The line before
    such a break has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(list(paths)).select(F.col("_metadata.file_name").alias("name"), quotes.alias("quotes"))
    return {r[0] for r in lines.where("quotes % 2 = 1").select("name").distinct().collect()}


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = ";",
    encoding: str = "UTF-8",
    required: Sequence[str] = (),
    keep_empty_strings: bool = False,
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read delimited files with a header into all-text columns.

    ``required`` names columns the caller needs; a missing one raises a
    ``ValueError`` naming it. Extra or reordered columns are harmless because
    columns are used by name. ``multiline`` allows quoted line breaks; it reads
    every file twice, so it is opt-in. With
    ``strict``, a record with too few or too many fields fails the read;
    otherwise missing fields are NULL.
    ``encoding`` must be a Java charset name such as ``ISO-8859-1``.
    """
    dialect = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST" if strict else "PERMISSIVE"}
    if keep_empty_strings:
        dialect["nullValue"] = NULL_MARKER
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.options(**dialect, header=True, encoding=encoding, columnPruning=not strict).csv(paths)
    if multiline:
        schema = ", ".join(f"`{name}` string" for name in df.columns)
        df = read_records(spark, paths, encoding).select(F.from_csv("record", schema, dialect).alias("row")).select("row.*")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{', '.join(paths)}: missing required column(s) {', '.join(missing)}")
    return df


def read_comma_csv(spark: SparkSession, path: str | Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """Comma-delimited file with a header, every column text, named by the
    header in its order and case. Values come back exactly as written:
    leading zeros, inner spaces and outer spaces intact; an empty field is
    NULL while a quoted empty field is the empty text."""
    return read_delimited(spark, path, sep=",", encoding=encoding, keep_empty_strings=True)


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, mode: str = "overwrite") -> None:
    """Write text columns as delimited files with a header.

    NULL becomes an empty field, the empty text a quoted empty field, and
    fields holding the separator or a quote are quoted with quotes doubled.
    Outer white space is kept exactly.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
