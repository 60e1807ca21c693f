"""Data-quality reports over the raw registry tables.

The curation silently keeps repeated rows, drops orphan keys and reads codes
by rules; these reports make each of those effects visible per month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthreg.functions.codes import int_code, strip_ws
from healthreg.functions.periods import month_index
from healthreg.operators.skew import gathered

# Distinct values that one task counts.
COUNTED_VALUES = 1_000_000
# From more partitions than these on, Spark sorts the rows of a whole file split
# in memory before it writes them to a shuffle.
UNSORTED_PARTITIONS = 200


def state_code_audit(facilities: DataFrame, state: int = 35) -> DataFrame:
    """Every raw managing-state value, its row count and how the numeric
    state rule reads it."""
    counts = facilities.groupBy(F.col("CO_ESTADO_GESTOR").alias("RAW_VALUE")).agg(F.count(F.lit(1)).alias("ROWS"))
    code = int_code("RAW_VALUE")
    return counts.select(
        "RAW_VALUE",
        "ROWS",
        code.alias("STATE_CODE"),
        F.coalesce(code == F.lit(state), F.lit(False)).alias(f"IN_STATE_{state}"),
    )


def normalised_postcode():
    """Postcode without outer white space and without the hyphen of the
    'nnnnn-nnn' form; kept only when it is eight ASCII digits, not all zeros."""
    t = strip_ws("CO_CEP")
    t = F.when(t.rlike(r"^[0-9]{5}-[0-9]{3}$"), F.regexp_replace(t, "-", "")).otherwise(t)
    return F.when(t.rlike(r"^[0-9]{8}$") & (t != F.lit("00000000")), t)


def postcode_quarantine(facilities: DataFrame) -> DataFrame:
    """Each facility row with its normalised postcode, or set aside with a
    reason: missing, zeros or format."""
    t = strip_ws("CO_CEP")
    t8 = F.when(t.rlike(r"^[0-9]{5}-[0-9]{3}$"), F.regexp_replace(t, "-", "")).otherwise(t)
    cep = normalised_postcode()
    reason = (
        F.when(cep.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("CO_CEP").isNull() | (t == ""), F.lit("missing"))
        .when(t8 == F.lit("00000000"), F.lit("zeros"))
        .otherwise(F.lit("format"))
    )
    return facilities.select(
        "PERIODO",
        "CO_UNIDADE",
        "CO_CEP",
        cep.alias("CEP_NORMALIZADO"),
        cep.isNull().alias("QUARANTINED"),
        reason.alias("REASON"),
    )


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows per table and month.

    Distinct rows compare every column, NULL equal to NULL. Each table is
    grouped by all its columns and then by month.
    Tables without ``PERIODO`` report one row with a NULL month.
    """
    parts = []
    for name, df in tables.items():
        groups = gathered(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        month = F.col("PERIODO") if "PERIODO" in df.columns else F.lit(None).cast("string")
        parts.append(
            groups.groupBy(month.alias("PERIODO")).agg(
                F.sum("n").alias("ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS")
            ).select(F.lit(name).alias("TABLE_NAME"), "PERIODO", "ROWS", "DISTINCT_ROWS")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("REPEATED_ROWS", F.col("ROWS") - F.col("DISTINCT_ROWS"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, month and text column: rows, NULLs, blanks, distinct
    values and longest value (in characters).

    Columns are unpivoted into (column, value) pairs and counted per value, then
    one row per column is made from those counts. Columns with few values are
    combined before the shuffle. Names and codes that hardly repeat within a
    month would only fill the memory of a task there, so their pairs are first
    dealt out by value, to as many tasks as there are values to count.
    """
    parts = []
    for name, df in tables.items():
        sizes = _distinct_values(df, [c for c, t in df.dtypes if t == "string" and c != "PERIODO"])
        few, many, held = [], [], 0
        for column in sorted(sizes, key=sizes.get):
            held += sizes[column]
            (few if held <= COUNTED_VALUES else many).append(column)
        if few:
            parts.append(_profile(name, _pairs(df, few)))
        if many:
            tasks = min(-(-sum(map(sizes.get, many)) // COUNTED_VALUES), UNSORTED_PARTITIONS)
            parts.append(_profile(name, _pairs(df, many).repartition(tasks, "PERIODO", "COLUMN_NAME", "V")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _month(df: DataFrame) -> Column:
    return (F.col("PERIODO") if "PERIODO" in df.columns else F.lit(None).cast("string")).alias("PERIODO")


def _distinct_values(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """About how many distinct values each column has, summed over the months."""
    return df.agg(*[F.approx_count_distinct(F.struct(_month(df), c)).alias(c) for c in columns]).first().asDict()


def _pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(_month(df), *columns).unpivot("PERIODO", columns, "COLUMN_NAME", "V")


def _profile(name: str, pairs: DataFrame) -> DataFrame:
    values = pairs.groupBy("PERIODO", "COLUMN_NAME", "V").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("PERIODO", "COLUMN_NAME").agg(
        F.sum("n").alias("ROWS"),
        F.coalesce(F.sum(F.when(F.col("V").isNull(), F.col("n"))), F.lit(0)).alias("NULLS"),
        F.coalesce(F.sum(F.when(F.col("V").isNotNull() & (strip_ws("V") == ""), F.col("n"))), F.lit(0)).alias("BLANKS"),
        F.count("V").alias("DISTINCT_VALUES"),
        F.max(F.length("V")).alias("MAX_LENGTH"),
    ).select(F.lit(name).alias("TABLE_NAME"), "PERIODO", "COLUMN_NAME", "ROWS", "NULLS", "BLANKS", "DISTINCT_VALUES", "MAX_LENGTH")


def volume(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and distinct entity keys per table and month, with the change in
    rows from the calendar month before (NULL when that month is empty)."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(
            df.groupBy("PERIODO").agg(F.count(F.lit(1)).alias("ROWS"), F.count_distinct(key).alias("KEYS"))
            .select(F.lit(name).alias("TABLE_NAME"), "PERIODO", "ROWS", "KEYS")
        )
    cur = parts[0]
    for p in parts[1:]:
        cur = cur.unionByName(p)
    cur = cur.withColumn("IDX", month_index("PERIODO"))
    prev = cur.select("TABLE_NAME", (F.col("IDX") + 1).alias("IDX"), F.col("ROWS").alias("PREV_ROWS"))
    return cur.join(prev, ["TABLE_NAME", "IDX"], "left").select(
        "TABLE_NAME", "PERIODO", "ROWS", "KEYS", (F.col("ROWS") - F.col("PREV_ROWS")).alias("ROWS_CHANGE")
    )


def _flag_orphans(left: DataFrame, right_keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Left rows with a boolean ``flag``: a key part is NULL or no right row
    matches. Right keys are deduplicated first so nothing multiplies."""
    marked = right_keys.select(*on).distinct().withColumn(flag + "_hit", F.lit(True))
    joined = left.join(marked, on, "left")
    return joined.withColumn(flag, F.col(flag + "_hit").isNull()).drop(flag + "_hit")


def orphan_keys(
    facilities: DataFrame,
    municipalities: DataFrame,
    services: DataFrame,
    classes: DataFrame,
    assignments: DataFrame,
    occupations: DataFrame,
    professionals: DataFrame,
) -> DataFrame:
    """Rows each curation join drops, per month: NULL key parts or no match.

    Every left table is scanned once; its joins are chained as left joins
    against deduplicated right keys and counted in one aggregation.
    """
    mun = municipalities.select(F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_GESTOR"))
    fac_keys = facilities.select("PERIODO", "CO_UNIDADE")
    f = _flag_orphans(facilities.select("PERIODO", "CO_MUNICIPIO_GESTOR"), mun, ["CO_MUNICIPIO_GESTOR"], "facility_municipality")
    f_counts = f.groupBy("PERIODO").agg(
        F.count(F.lit(1)).alias("T"), F.count_if("facility_municipality").alias("facility_municipality")
    )

    cls = classes.select(
        F.col("CO_SERVICO_ESPECIALIZADO").alias("CO_SERVICO"), F.col("CO_CLASSIFICACAO_SERVICO").alias("CO_CLASSIFICACAO")
    )
    s = services.select("PERIODO", "CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO")
    s = _flag_orphans(s, cls, ["CO_SERVICO", "CO_CLASSIFICACAO"], "service_class")
    s = _flag_orphans(s, fac_keys, ["PERIODO", "CO_UNIDADE"], "service_facility")
    s_counts = s.groupBy("PERIODO").agg(
        F.count(F.lit(1)).alias("T"),
        F.count_if("service_class").alias("service_class"),
        F.count_if("service_facility").alias("service_facility"),
    )

    a = assignments.select("PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO")
    a = _flag_orphans(a, occupations, ["CO_CBO"], "assignment_occupation")
    a = _flag_orphans(a, fac_keys, ["PERIODO", "CO_UNIDADE"], "assignment_facility")
    a = _flag_orphans(a, professionals.select("PERIODO", "CO_PROFISSIONAL_SUS"), ["PERIODO", "CO_PROFISSIONAL_SUS"], "assignment_professional")
    a_counts = a.groupBy("PERIODO").agg(
        F.count(F.lit(1)).alias("T"),
        F.count_if("assignment_occupation").alias("assignment_occupation"),
        F.count_if("assignment_facility").alias("assignment_facility"),
        F.count_if("assignment_professional").alias("assignment_professional"),
    )

    def rows(counts: DataFrame, names: list[str]) -> DataFrame:
        return counts.select(
            "PERIODO",
            F.explode(F.array(*[F.struct(F.lit(n).alias("JOIN_NAME"), F.col("T").alias("ROWS_TOTAL"), F.col(n).alias("ROWS_ORPHAN")) for n in names])).alias("r"),
        ).select("PERIODO", "r.JOIN_NAME", "r.ROWS_TOTAL", "r.ROWS_ORPHAN")

    return (
        rows(f_counts, ["facility_municipality"])
        .unionByName(rows(s_counts, ["service_class", "service_facility"]))
        .unionByName(rows(a_counts, ["assignment_occupation", "assignment_facility", "assignment_professional"]))
    )


def catalog_gaps(services: DataFrame, classes: DataFrame) -> DataFrame:
    """(service, class) pairs used by facilities that the class catalogue
    lacks, with row and facility counts and whether zero padding would match."""
    keys = classes.select(
        F.col("CO_SERVICO_ESPECIALIZADO").alias("S"), F.col("CO_CLASSIFICACAO_SERVICO").alias("C")
    ).distinct()
    used = services.groupBy("CO_SERVICO", "CO_CLASSIFICACAO").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count_distinct("CO_UNIDADE").alias("FACILITIES")
    )
    gaps = used.join(keys, (used["CO_SERVICO"] == keys["S"]) & (used["CO_CLASSIFICACAO"] == keys["C"]), "left_anti")
    padded = keys.select(F.col("S").alias("PS"), F.col("C").alias("PC"), F.lit(True).alias("hit"))
    pc = F.when(F.col("CO_CLASSIFICACAO").rlike(r"^[0-9]{1,2}$"), F.lpad("CO_CLASSIFICACAO", 3, "0"))
    gaps = gaps.withColumn("PADDED", pc)
    out = gaps.join(padded, (gaps["CO_SERVICO"] == padded["PS"]) & (gaps["PADDED"] == padded["PC"]), "left")
    return out.select("CO_SERVICO", "CO_CLASSIFICACAO", "ROWS", "FACILITIES", F.coalesce("hit", F.lit(False)).alias("PADDED_MATCH"))


def unlisted_professionals(assignments: DataFrame, professionals: DataFrame) -> DataFrame:
    """Professionals with assignments in a month but absent from that
    month's listing, so the curated workforce loses them."""
    a = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).groupBy("CO_PROFISSIONAL_SUS", "PERIODO").agg(
        F.count(F.lit(1)).alias("ASSIGNMENTS"), F.count_distinct("CO_UNIDADE").alias("FACILITIES")
    )
    listed = professionals.select("CO_PROFISSIONAL_SUS", "PERIODO").distinct()
    missing = a.join(listed, ["CO_PROFISSIONAL_SUS", "PERIODO"], "left_anti")
    ever = professionals.select("CO_PROFISSIONAL_SUS").distinct().withColumn("LISTED_OTHER_MONTHS", F.lit(True))
    return missing.join(ever, "CO_PROFISSIONAL_SUS", "left").select(
        "CO_PROFISSIONAL_SUS", "PERIODO", "ASSIGNMENTS", "FACILITIES", F.coalesce("LISTED_OTHER_MONTHS", F.lit(False)).alias("LISTED_OTHER_MONTHS")
    )


def month_close(period_col: str = "PERIODO"):
    """First instant of the month after a ``yyyyMM`` period (zone-free)."""
    start = F.to_timestamp_ntz(F.concat(F.col(period_col), F.lit("01")), F.lit("yyyyMMdd"))
    return start + F.expr("INTERVAL 1 MONTH")


def late_rows(assignments: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per month: rows, rows that reached the landing zone later than the
    month's close plus ``grace_days``, and the largest delay in days."""
    delay = F.timestamp_diff("MICROSECOND", month_close(), F.col("DT_CARGA")) / F.lit(86_400_000_000.0)
    return (
        assignments.select("PERIODO", delay.alias("d"))
        .groupBy("PERIODO")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_if(F.col("d") > F.lit(float(grace_days))).alias("LATE_ROWS"),
            F.max("d").alias("MAX_DELAY_DAYS"),
        )
    )
