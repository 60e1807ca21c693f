"""Monthly history: facility versions and diffs, workforce flows and spells.

Month comparisons use a month index (``yyyy * 12 + mm``) so that 202312 is
followed by 202401. Comparing a month with the one before is an equi-join of
per-month sets against the same sets shifted by one month, never a window
over raw assignment rows, so a facility with very many rows does not land in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthreg.functions.periods import month_index, period_from_index
from healthreg.operators.skew import gathered, partitions_for

TRACKED = ("NO_FANTASIA", "NO_BAIRRO", "CO_CEP", "CO_ESTADO_GESTOR", "CO_MUNICIPIO_GESTOR", "TP_UNIDADE")


def _present_months(df: DataFrame) -> DataFrame:
    return df.select(month_index("PERIODO").alias("IDX")).distinct()


def current_directory(facilities: DataFrame) -> DataFrame:
    """One row per facility from the latest month listing it: the row with the
    latest update date (unreadable dates lose), ties broken by the smallest
    attribute tuple; ``ACTIVE`` when listed in the table's latest month.

    Both choices are aggregations (a maximum, then a minimum over a struct
    that orders rows as required), so they combine map-side and a code that
    repeats across a large share of the rows never gathers in one task.
    """
    latest_month = facilities.agg(F.max("PERIODO")).first()[0]
    f = facilities.where(F.col("CO_UNIDADE").isNotNull())
    last = f.groupBy("CO_UNIDADE").agg(F.max("PERIODO").alias("LAST_PERIOD"))
    rows = f.join(last, (f["CO_UNIDADE"] == last["CO_UNIDADE"]) & (f["PERIODO"] == last["LAST_PERIOD"]), "left_semi")
    updated = F.try_to_timestamp(F.col("DT_ATUALIZACAO"), F.lit("dd/MM/yyyy"))
    # later dates sort first; an unreadable date sorts after every date
    rank = F.coalesce(-F.unix_seconds(updated), F.lit(2**62))
    best = rows.groupBy("CO_UNIDADE", "PERIODO").agg(F.min(F.struct(rank.alias("r"), *TRACKED)).alias("b"))
    return best.select(
        "CO_UNIDADE",
        F.col("PERIODO").alias("LAST_PERIOD"),
        *[F.col("b." + c).alias(c) for c in TRACKED],
        (F.col("PERIODO") == F.lit(latest_month)).alias("ACTIVE"),
    )


def month_values(facilities: DataFrame) -> DataFrame:
    """Per facility and month listing it: the tracked tuple (the smallest one
    when the month's rows differ), NULL first, text by code point."""
    f = facilities.where(F.col("CO_UNIDADE").isNotNull())
    return f.groupBy("CO_UNIDADE", "PERIODO").agg(F.min(F.struct(*TRACKED)).alias("V"))


def snapshot_diff(facilities: DataFrame) -> DataFrame:
    """Facilities added, removed or changed against the calendar month before,
    for every month present except the first. A change compares, per
    column, the set of raw values of the facility's rows in each month."""
    f = facilities.where(F.col("CO_UNIDADE").isNotNull())
    sets = f.groupBy("CO_UNIDADE", month_index("PERIODO").alias("IDX")).agg(
        *[F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in TRACKED]
    )
    cur = sets.select("CO_UNIDADE", "IDX", *[F.col(c).alias("c_" + c) for c in TRACKED], F.lit(True).alias("in_cur"))
    prev = sets.select("CO_UNIDADE", (F.col("IDX") + 1).alias("IDX"), *[F.col(c).alias("p_" + c) for c in TRACKED], F.lit(True).alias("in_prev"))
    months = _present_months(facilities)
    first = months.agg(F.min("IDX")).first()[0]
    both = cur.join(prev, ["CO_UNIDADE", "IDX"], "full_outer").join(months.where(F.col("IDX") > F.lit(first)), "IDX", "left_semi")
    changed = F.filter(
        F.array(*[F.when(~(F.col("c_" + c) == F.col("p_" + c)), F.lit(c)) for c in TRACKED]), lambda x: x.isNotNull()
    )
    kind = (
        F.when(F.col("in_prev").isNull(), F.lit("added"))
        .when(F.col("in_cur").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = both.select(
        period_from_index("IDX").alias("PERIODO"),
        "CO_UNIDADE",
        kind.alias("CHANGE"),
        F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>")).alias("COLUMNS_CHANGED"),
    )
    return out.where(F.col("CHANGE").isNotNull())


def lifetimes(facilities: DataFrame, assignments: DataFrame) -> DataFrame:
    """First and last listing month, months listed, gaps in between and
    months with staff of every listed facility."""
    f = facilities.where(F.col("CO_UNIDADE").isNotNull()).groupBy("CO_UNIDADE").agg(
        F.min("PERIODO").alias("FIRST_PERIOD"),
        F.max("PERIODO").alias("LAST_PERIOD"),
        F.count_distinct("PERIODO").cast("int").alias("MONTHS_LISTED"),
    )
    staffed = assignments.where(F.col("CO_UNIDADE").isNotNull()).groupBy("CO_UNIDADE").agg(
        F.count_distinct("PERIODO").cast("int").alias("MONTHS_STAFFED")
    )
    span = month_index("LAST_PERIOD") - month_index("FIRST_PERIOD") + 1
    return f.join(staffed, "CO_UNIDADE", "left").select(
        "CO_UNIDADE",
        "FIRST_PERIOD",
        "LAST_PERIOD",
        "MONTHS_LISTED",
        (span - F.col("MONTHS_LISTED")).cast("int").alias("MONTHS_MISSING"),
        F.coalesce("MONTHS_STAFFED", F.lit(0)).alias("MONTHS_STAFFED"),
    )


def tenure(assignments: DataFrame) -> DataFrame:
    """Maximal runs of consecutive months of each professional at each
    facility (gaps-and-islands over distinct months)."""
    pm = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull() & F.col("CO_UNIDADE").isNotNull()).select(
        "CO_PROFISSIONAL_SUS", "CO_UNIDADE", month_index("PERIODO").alias("IDX")
    ).distinct()
    w = Window.partitionBy("CO_PROFISSIONAL_SUS", "CO_UNIDADE").orderBy("IDX")
    runs = pm.withColumn("RUN", F.col("IDX") - F.row_number().over(w))
    agg = runs.groupBy("CO_PROFISSIONAL_SUS", "CO_UNIDADE", "RUN").agg(
        F.min("IDX").alias("a"), F.max("IDX").alias("b"), F.count(F.lit(1)).cast("int").alias("MONTHS")
    )
    return agg.select(
        "CO_PROFISSIONAL_SUS", "CO_UNIDADE", period_from_index("a").alias("FIRST_PERIOD"), period_from_index("b").alias("LAST_PERIOD"), "MONTHS"
    )


def _membership(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, IDX, in_cur, in_prev): each distinct member in the month and the
    month before, from a full outer join of the sets with the shifted sets."""
    cur = pairs.withColumn("in_cur", F.lit(True))
    prev = pairs.select(*keys, (F.col("IDX") + 1).alias("IDX")).withColumn("in_prev", F.lit(True))
    return cur.join(prev, [*keys, "IDX"], "full_outer").select(
        *keys, "IDX", F.coalesce("in_cur", F.lit(False)).alias("in_cur"), F.coalesce("in_prev", F.lit(False)).alias("in_prev")
    )


def month_over_month(assignments: DataFrame) -> DataFrame:
    """Per facility and month: headcount, joiners and leavers against the
    calendar month before (months present except the earliest)."""
    pairs = assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull()).select(
        "CO_UNIDADE", "CO_PROFISSIONAL_SUS", month_index("PERIODO").alias("IDX")
    ).distinct()
    months = _present_months(assignments)
    first = months.agg(F.min("IDX")).first()[0]
    m = _membership(pairs, ["CO_UNIDADE", "CO_PROFISSIONAL_SUS"]).join(months.where(F.col("IDX") > F.lit(first)), "IDX", "left_semi")
    agg = m.groupBy("CO_UNIDADE", "IDX").agg(
        F.count_if("in_cur").alias("HEADCOUNT"),
        F.count_if(F.col("in_cur") & ~F.col("in_prev")).alias("JOINERS"),
        F.count_if(F.col("in_prev") & ~F.col("in_cur")).alias("LEAVERS"),
    )
    return agg.select("CO_UNIDADE", period_from_index("IDX").alias("PERIODO"), "HEADCOUNT", "JOINERS", "LEAVERS")


def transfers(assignments: DataFrame) -> DataFrame:
    """Professionals who left some facilities and joined others from one
    month to the next: one row per (departure, arrival) facility pair."""
    pairs = assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull()).select(
        "CO_PROFISSIONAL_SUS", "CO_UNIDADE", month_index("PERIODO").alias("IDX")
    ).distinct()
    months = _present_months(assignments)
    m = _membership(pairs, ["CO_PROFISSIONAL_SUS", "CO_UNIDADE"]).join(months, "IDX", "left_semi")
    left = m.where(F.col("in_prev") & ~F.col("in_cur")).select("CO_PROFISSIONAL_SUS", "IDX", F.col("CO_UNIDADE").alias("FROM_UNIDADE"))
    joined = m.where(F.col("in_cur") & ~F.col("in_prev")).select("CO_PROFISSIONAL_SUS", "IDX", F.col("CO_UNIDADE").alias("TO_UNIDADE"))
    return left.join(joined, ["CO_PROFISSIONAL_SUS", "IDX"]).select(
        "CO_PROFISSIONAL_SUS", period_from_index("IDX").alias("PERIODO"), "FROM_UNIDADE", "TO_UNIDADE"
    )


def dedup_records(assignments: DataFrame, marks: Sequence[str] = ()) -> DataFrame:
    """One row per distinct assignment record (all columns but the arrival
    time equal, NULL equal to NULL), with its earliest arrival. ``marks`` are
    boolean columns outside the record, true if they are on any of its rows.

    Rows are shuffled once, by month and a part of the month, so a write
    partitioned by month gets a few files for each and needs no further shuffle."""
    keys = [c for c in assignments.columns if c not in ("DT_CARGA", *marks)]
    parts = max(1, partitions_for(assignments) // 4)
    rows = assignments.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    firsts = gathered(rows, "PERIODO", "_part").groupBy(*keys, "_part").agg(
        F.min("DT_CARGA").alias("DT_CARGA"), *[F.max(m).alias(m) for m in marks]
    )
    return firsts.select(*assignments.columns)
