"""Versioned facility history (type-2 slowly changing dimension).

A version is a maximal run of a facility's listed months with equal tracked
values; unlisted months in between do not break a run. The history is
merged month by month: a facility whose values change gets its open version
closed and a new one opened, in the same rewrite of the history table.
Merging a batch of months at once gives the same rows as merging them one
by one, and merging a month again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthreg.operators.history import TRACKED, month_values

HISTORY_SCHEMA = T.StructType(
    [T.StructField("CO_UNIDADE", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TRACKED]
    + [
        T.StructField("VALID_FROM", T.StringType()),
        T.StructField("VALID_TO", T.StringType()),
        T.StructField("IS_CURRENT", T.BooleanType()),
    ]
)


def _same(a, b):
    """Field-wise equality of two tracked tuples, NULL equal to NULL."""
    out = F.lit(True)
    for c in TRACKED:
        out = out & a[c].eqNullSafe(b[c])
    return out


def _runs(rows: DataFrame) -> DataFrame:
    """Versions from (CO_UNIDADE, PERIODO, TO, V) rows ordered by month."""
    w = Window.partitionBy("CO_UNIDADE").orderBy("PERIODO")
    prev = F.lag("V").over(w)
    starts = F.when(prev.isNull() | ~_same(F.col("V"), prev), 1).otherwise(0)
    numbered = rows.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(w))
    versions = numbered.groupBy("CO_UNIDADE", "_run").agg(
        F.min_by("V", "PERIODO").alias("V"), F.min("PERIODO").alias("VALID_FROM"), F.max("TO").alias("VALID_TO")
    )
    last = F.max("_run").over(Window.partitionBy("CO_UNIDADE"))
    return versions.select(
        "CO_UNIDADE", *[F.col("V." + c).alias(c) for c in TRACKED], "VALID_FROM", "VALID_TO", (F.col("_run") == last).alias("IS_CURRENT")
    )


def merge_months(history: DataFrame, facilities: DataFrame) -> DataFrame:
    """Merge the months of ``facilities`` into ``history``.

    ``facilities`` is the registry with all its months. Months newer than the
    history continue each open version, or close it and open another. A
    facility for which an older month says something that the history does not
    hold is built anew from all its months, so months may arrive in any order.
    """
    last = history.agg(F.max("VALID_TO")).first()[0]
    mv = month_values(facilities).select("CO_UNIDADE", "PERIODO", F.col("PERIODO").alias("TO"), "V")
    if last is None:
        return _runs(mv).select(*HISTORY_SCHEMA.names)
    known = history.select(F.col("CO_UNIDADE").alias("_unit"), "VALID_FROM", "VALID_TO", F.struct(*TRACKED).alias("_v"))
    held = (F.col("CO_UNIDADE") == F.col("_unit")) & F.col("PERIODO").between(F.col("VALID_FROM"), F.col("VALID_TO"))
    older = mv.where(F.col("PERIODO") <= F.lit(last))
    amended = older.join(known, held & _same(F.col("V"), F.col("_v")), "left_anti").select("CO_UNIDADE").distinct()

    kept = history.join(amended, "CO_UNIDADE", "left_anti")
    open_rows = kept.where("IS_CURRENT").select(
        "CO_UNIDADE", F.col("VALID_FROM").alias("PERIODO"), F.col("VALID_TO").alias("TO"), F.struct(*TRACKED).alias("V")
    )
    newer = mv.where(F.col("PERIODO") > F.lit(last)).join(amended, "CO_UNIDADE", "left_anti")
    changed = _runs(open_rows.unionByName(newer).unionByName(mv.join(amended, "CO_UNIDADE", "left_semi")))
    closed = kept.where("not IS_CURRENT")
    return closed.select(*HISTORY_SCHEMA.names).unionByName(changed.select(*HISTORY_SCHEMA.names))
