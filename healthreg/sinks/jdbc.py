"""Refresh a database table from a DataFrame through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from healthreg.sinks.contracts import TableContract, bind, check_identifier, conform, count_violating_rows
from healthreg.sinks.tables import SchemaViolation, stage


def refresh_jdbc(
    text_rows: DataFrame,
    url: str,
    table: str,
    contract: TableContract,
    properties: dict[str, str] | None = None,
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> int:
    """Replace all rows of a database table, keeping its definition.

    Rows are bound by position, validated and typed first; a violation raises
    :class:`SchemaViolation` and the table is not touched. The write then
    truncates and inserts in batches from every partition in parallel
    (``num_partitions`` caps the concurrent connections). Credentials come
    from ``properties``. A connection lost during the insert can still leave
    a partial table; rerunning the refresh repairs it. Returns the row count.
    """
    check_identifier(table)
    bound = bind(text_rows, contract)
    staged = stage(bound, f"{contract.name.lower()}-jdbc")
    bad = count_violating_rows(staged, contract)
    if bad:
        raise SchemaViolation(table, bad)
    typed = conform(staged, contract)
    writer = (
        typed.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batchsize))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=dict(properties or {}))
    return staged.count()
