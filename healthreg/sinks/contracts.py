"""Typed serving schemas and the checks that guard them.

The serving tables bind columns by position and have fixed types. Curated
rows are text; typing happens last, after the joins. ``violations`` lists
every value a table would reject, so a load can be refused before the
target is touched; ``conform`` casts rows that passed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.functions.codes import is_int_text


@dataclass(frozen=True)
class Field:
    """One column of a serving table: name, kind and, for text, its length limit."""

    name: str
    kind: str  # "varchar", "char", "integer" or "date"
    length: int | None = None

    @property
    def ddl(self) -> str:
        if self.kind == "varchar":
            return f"{self.name} VARCHAR({self.length})"
        if self.kind == "char":
            return f"{self.name} CHAR({self.length})"
        if self.kind == "integer":
            return f"{self.name} INT"
        return f"{self.name} DATE"

    @property
    def spark_type(self) -> T.DataType:
        return {"integer": T.IntegerType(), "date": T.DateType()}.get(self.kind, T.StringType())


@dataclass(frozen=True)
class TableContract:
    """A serving table's typed columns, in the order they are bound."""

    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f.ddl for f in self.fields)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type) for f in self.fields])


# The three serving tables, columns in order.
CURATED_ESTABELECIMENTOS = TableContract(
    "CURATED_ESTABELECIMENTOS",
    (
        Field("CO_UNIDADE", "varchar", 100),
        Field("CO_PROFISSIONAL_SUS", "varchar", 100),
        Field("NO_PROFISSIONAL", "varchar", 100),
        Field("CO_CBO", "varchar", 30),
        Field("TP_SUS_NAO_SUS", "char", 1),
        Field("DS_ATIVIDADE_PROFISSIONAL", "varchar", 100),
        Field("NO_FANTASIA", "varchar", 100),
        Field("NO_BAIRRO", "varchar", 100),
        Field("NO_MUNICIPIO", "varchar", 100),
        Field("CO_MUNICIPIO", "integer"),
        Field("CO_SIGLA_ESTADO", "char", 2),
        Field("CO_CEP", "integer"),
        Field("DATA_INGESTAO", "date"),
    ),
)

CURATED_SERVICOS = TableContract(
    "CURATED_SERVICOS",
    (
        Field("CO_UNIDADE", "varchar", 100),
        Field("CO_SERVICO", "integer"),
        Field("CO_CLASSIFICACAO", "integer"),
        Field("DS_CLASSIFICACAO_SERVICO", "varchar", 100),
        Field("DATA_INGESTAO", "date"),
    ),
)

POPULACAO = TableContract(
    "POPULACAO",
    (
        Field("CO_MUNICIPIO", "integer"),
        Field("NO_MUNICIPIO", "varchar", 50),
        Field("POPULACAO", "integer"),
    ),
)

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def check_identifier(name: str) -> str:
    """Refuse table names that are not plain (optionally qualified) identifiers."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def bind(df: DataFrame, contract: TableContract) -> DataFrame:
    """Bind columns by position to the contract's names."""
    if len(df.columns) != len(contract.fields):
        raise ValueError(
            f"{contract.name} has {len(contract.fields)} columns, the input has {len(df.columns)}: {df.columns}"
        )
    return df.toDF(*contract.names)


def _text(c: Column) -> Column:
    return c.cast("string")


def value_violates(field: Field, c: Column) -> Column:
    """True when a non-NULL value would be rejected by ``field``.

    Text longer than its limit once trailing spaces are removed is rejected;
    integer text must be an optional sign and digits within 32 bits; a date
    must parse. NULL never violates.
    """
    if field.kind in ("varchar", "char"):
        bad = F.length(F.rtrim(_text(c))) > F.lit(field.length)
    elif field.kind == "integer":
        bad = ~is_int_text(_text(c))
    else:
        bad = F.try_to_timestamp(_text(c), F.lit("yyyy-MM-dd")).isNull()
    return c.isNotNull() & bad


def violations(df: DataFrame, contract: TableContract, carry: Sequence[str] = ()) -> DataFrame:
    """One row per rejected value: the ``carry`` columns of its row,
    ``COLUMN_NAME`` and ``BAD_VALUE`` (as text). ``df`` is bound by name to
    the contract. A single pass with no shuffle: each row emits an array of
    its bad values, exploded."""
    checks = [
        F.when(value_violates(f, F.col(f.name)), F.struct(F.lit(f.name.upper()).alias("COLUMN_NAME"), _text(F.col(f.name)).alias("BAD_VALUE")))
        for f in contract.fields
    ]
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(*carry, F.explode(bad).alias("v")).select(*carry, "v.COLUMN_NAME", "v.BAD_VALUE")


def count_violating_rows(df: DataFrame, contract: TableContract) -> int:
    """Rows with at least one rejected value (one small aggregate)."""
    any_bad = F.lit(False)
    for f in contract.fields:
        any_bad = any_bad | value_violates(f, F.col(f.name))
    return df.where(any_bad).count()


def conform(df: DataFrame, contract: TableContract, keep: Sequence[str] = ()) -> DataFrame:
    """Cast rows to the contract's types. Integers parse ('007' is 7), text
    is kept as it is, NULL stays NULL; a value that does not parse becomes
    NULL, so call it on rows that passed :func:`violations` before loading.
    ``keep`` names extra columns carried along unchanged."""
    cols = []
    for f in contract.fields:
        c = F.col(f.name)
        if f.kind == "integer":
            cols.append(_text(c).try_cast("int").alias(f.name))
        elif f.kind == "date":
            cols.append(c.cast("date").alias(f.name))
        else:
            cols.append(_text(c).alias(f.name))
    return df.select(*cols, *keep)
