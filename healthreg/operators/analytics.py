"""Workforce and service analytics built from the raw and curated tables.

Counts are exact. Aggregations run with map-side partial aggregation, so a
facility holding a large share of the assignments is reduced before the
shuffle; distinct counts shuffle on (group, value) pairs first, which spreads
a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthreg.functions.codes import flag, hours, int_code, state_prefix, strip_ws
from healthreg.functions.periods import month_index, period_from_index
from healthreg.operators.skew import gathered

HOURS_COLUMNS = ("QT_CARGA_HORARIA_AMBULATORIAL", "QT_CARGA_HORARIA_OUTROS", "QT_CARGA_HOR_HOSP_SUS")


def facility_headcount(assignments: DataFrame) -> DataFrame:
    """Per facility and month: distinct assignment rows, professionals,
    occupations and public-system rows. Exact repeated rows count once."""
    person = ("CO_UNIDADE", "PERIODO", "CO_PROFISSIONAL_SUS")
    rows = gathered(assignments.where(F.col("CO_UNIDADE").isNotNull()), *person).distinct()
    jobs = rows.groupBy(*person, "CO_CBO").agg(F.count(F.lit(1)).alias("N"), F.count_if(flag("TP_SUS_NAO_SUS") == "S").alias("S"))
    # a professional counts with the first of the jobs, which are few and in place
    first = F.row_number().over(Window.partitionBy(*person).orderBy("CO_CBO")) == 1
    counted = jobs.withColumn("P", (first & F.col("CO_PROFISSIONAL_SUS").isNotNull()).cast("long"))
    occupations = counted.groupBy("CO_UNIDADE", "PERIODO", "CO_CBO").agg(F.sum("N").alias("N"), F.sum("P").alias("P"), F.sum("S").alias("S"))
    return occupations.groupBy("CO_UNIDADE", "PERIODO").agg(
        F.sum("N").alias("ASSIGNMENTS"),
        F.sum("P").alias("PROFESSIONALS"),
        F.count("CO_CBO").alias("OCCUPATIONS"),
        F.sum("S").alias("SUS_ASSIGNMENTS"),
    )


def sus_share(assignments: DataFrame) -> DataFrame:
    """Per facility and month: rows flagged public ('S'), private ('N') or
    unreadable, and the public share among the readable ones."""
    f = flag("TP_SUS_NAO_SUS")
    agg = assignments.where(F.col("CO_UNIDADE").isNotNull()).groupBy("CO_UNIDADE", "PERIODO").agg(
        F.count_if(f == "S").alias("SUS_ROWS"),
        F.count_if(f == "N").alias("NON_SUS_ROWS"),
        F.count_if(f.isNull() | ~f.isin("S", "N")).alias("UNKNOWN_ROWS"),
    )
    known = F.col("SUS_ROWS") + F.col("NON_SUS_ROWS")
    return agg.withColumn("SUS_SHARE", F.when(known > 0, F.col("SUS_ROWS") / known))


def weekly_hours(assignments: DataFrame) -> DataFrame:
    """Per professional and month: distinct assignment rows, facilities and
    contracted weekly hours by kind. Exact repeated rows count once."""
    rows = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).distinct()
    amb, oth, hosp = (hours(c) for c in HOURS_COLUMNS)
    agg = rows.groupBy("CO_PROFISSIONAL_SUS", "PERIODO").agg(
        F.count(F.lit(1)).alias("ASSIGNMENTS"),
        F.count_distinct("CO_UNIDADE").alias("FACILITIES"),
        F.sum(amb).alias("HOURS_AMBULATORIAL"),
        F.sum(oth).alias("HOURS_OTHER"),
        F.sum(hosp).alias("HOURS_HOSPITAL"),
    )
    return agg.withColumn("TOTAL_HOURS", F.col("HOURS_AMBULATORIAL") + F.col("HOURS_OTHER") + F.col("HOURS_HOSPITAL"))


def weekly_capacity(assignments: DataFrame) -> DataFrame:
    """Per facility and month: contracted weekly hours split by the
    public-system flag. Exact repeated rows count once."""
    rows = gathered(assignments.where(F.col("CO_UNIDADE").isNotNull()), *assignments.columns).distinct()
    total = hours(HOURS_COLUMNS[0]) + hours(HOURS_COLUMNS[1]) + hours(HOURS_COLUMNS[2])
    f = flag("TP_SUS_NAO_SUS")
    agg = rows.select("CO_UNIDADE", "PERIODO", f.alias("f"), total.alias("h")).groupBy("CO_UNIDADE", "PERIODO").agg(
        F.sum(F.when(F.col("f") == "S", F.col("h")).otherwise(0)).alias("HOURS_SUS"),
        F.sum(F.when(F.col("f") == "N", F.col("h")).otherwise(0)).alias("HOURS_NON_SUS"),
        F.sum(F.when(F.col("f").isNull() | ~F.col("f").isin("S", "N"), F.col("h")).otherwise(0)).alias("HOURS_UNKNOWN"),
    )
    return agg.withColumn("HOURS_TOTAL", F.col("HOURS_SUS") + F.col("HOURS_NON_SUS") + F.col("HOURS_UNKNOWN"))


def multi_facility(assignments: DataFrame) -> DataFrame:
    """Professionals working at two or more facilities in one month, with the
    sorted facility list and the number of states it spans."""
    pairs = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull() & F.col("CO_UNIDADE").isNotNull()).select(
        "CO_PROFISSIONAL_SUS", "PERIODO", "CO_UNIDADE"
    ).distinct()
    agg = pairs.groupBy("CO_PROFISSIONAL_SUS", "PERIODO").agg(
        F.count(F.lit(1)).cast("int").alias("N_FACILITIES"),
        F.array_sort(F.collect_list("CO_UNIDADE")).alias("FACILITIES"),
        F.count_distinct(state_prefix("CO_UNIDADE")).cast("int").alias("N_STATES"),
    )
    return agg.where(F.col("N_FACILITIES") >= 2)


def entrants(assignments: DataFrame) -> DataFrame:
    """Per month: active professionals, those seen for the first time and
    those seen for the last time."""
    pm = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).select("CO_PROFISSIONAL_SUS", "PERIODO").distinct()
    span = pm.groupBy("CO_PROFISSIONAL_SUS").agg(F.min("PERIODO").alias("FIRST"), F.max("PERIODO").alias("LAST"))
    active = pm.groupBy("PERIODO").agg(F.count(F.lit(1)).alias("ACTIVE"))
    first = span.groupBy(F.col("FIRST").alias("PERIODO")).agg(F.count(F.lit(1)).alias("ENTRANTS"))
    last = span.groupBy(F.col("LAST").alias("PERIODO")).agg(F.count(F.lit(1)).alias("LEAVERS"))
    months = assignments.select("PERIODO").distinct()
    out = months.join(active, "PERIODO", "left").join(first, "PERIODO", "left").join(last, "PERIODO", "left")
    return out.select(
        "PERIODO",
        F.coalesce("ACTIVE", F.lit(0)).alias("ACTIVE"),
        F.coalesce("ENTRANTS", F.lit(0)).alias("ENTRANTS"),
        F.coalesce("LEAVERS", F.lit(0)).alias("LEAVERS"),
    )


def occupation_trend(assignments: DataFrame) -> DataFrame:
    """Monthly distinct professionals per occupation from its first month
    on, 0 in months without rows, with the change from the previous month
    present in the table.

    The (occupation, month) grid is built by expanding each occupation's
    month-index range and keeping the months present in the table: an
    equi-join, its size bounded by the output.
    """
    months = assignments.select("PERIODO").distinct().select("PERIODO", month_index("PERIODO").alias("IDX"))
    last_idx = months.agg(F.max("IDX")).first()[0]
    counts = assignments.where(F.col("CO_CBO").isNotNull()).groupBy("CO_CBO", "PERIODO").agg(
        F.count_distinct("CO_PROFISSIONAL_SUS").alias("PROFESSIONALS")
    )
    first = counts.groupBy("CO_CBO").agg(F.min(month_index("PERIODO")).alias("F"))
    grid = first.select("CO_CBO", F.explode(F.sequence("F", F.lit(last_idx))).alias("IDX")).join(months, "IDX")
    full = grid.join(counts, ["CO_CBO", "PERIODO"], "left").select(
        "CO_CBO", "PERIODO", "IDX", F.coalesce("PROFESSIONALS", F.lit(0)).alias("PROFESSIONALS")
    )
    w = Window.partitionBy("CO_CBO").orderBy("IDX")
    return full.select("CO_CBO", "PERIODO", "PROFESSIONALS", (F.col("PROFESSIONALS") - F.lag("PROFESSIONALS").over(w)).alias("CHANGE"))


def top_occupations(assignments: DataFrame, occupations: DataFrame, k: int = 20) -> DataFrame:
    """The k occupations with most distinct professionals per month, ties kept."""
    counts = assignments.where(F.col("CO_CBO").isNotNull()).groupBy("PERIODO", "CO_CBO").agg(
        F.count_distinct("CO_PROFISSIONAL_SUS").alias("PROFESSIONALS")
    )
    ranked = counts.withColumn("RANK", F.rank().over(Window.partitionBy("PERIODO").orderBy(F.desc("PROFESSIONALS"))).cast("int"))
    desc = occupations.groupBy("CO_CBO").agg(F.min(F.upper(strip_ws("DS_ATIVIDADE_PROFISSIONAL"))).alias("DESCRIPTION"))
    return ranked.where(F.col("RANK") <= k).join(desc, "CO_CBO", "left").select(
        "PERIODO", "CO_CBO", "DESCRIPTION", "PROFESSIONALS", "RANK"
    )


def rollup(assignments: DataFrame, facilities: DataFrame) -> DataFrame:
    """Assignments and distinct professionals of one month at facility,
    municipality, state and national level (``LEVEL`` 3 to 0).

    In the order of their facility codes, a professional's facilities of one
    municipality or state lie together. Each professional is counted at the
    first one, so only sums are rolled up and no row is repeated per level."""
    listed = facilities.select("CO_UNIDADE").distinct()
    pairs = assignments.join(listed, "CO_UNIDADE", "left_semi").groupBy("CO_UNIDADE", "CO_PROFISSIONAL_SUS").agg(F.count(F.lit(1)).alias("n"))
    state, municipality = state_prefix("CO_UNIDADE"), F.substring("CO_UNIDADE", 1, 6)
    # rows without a professional are only counted: none needs those of other facilities
    alone = F.when(F.col("CO_PROFISSIONAL_SUS").isNull(), F.col("CO_UNIDADE"))
    before = F.lag("CO_UNIDADE").over(Window.partitionBy("CO_PROFISSIONAL_SUS", alone).orderBy("CO_UNIDADE"))
    person = F.col("CO_PROFISSIONAL_SUS").isNotNull()
    seen = pairs.withColumn("before", before)
    units = seen.groupBy("CO_UNIDADE").agg(
        F.sum("n").alias("n"),
        F.count_if(person).alias("p3"),
        F.count_if(person & ~F.substring("before", 1, 6).eqNullSafe(municipality)).alias("p2"),
        F.count_if(person & ~state_prefix("before").eqNullSafe(state)).alias("p1"),
        F.count_if(person & F.col("before").isNull()).alias("p0"),
    )
    agg = units.select(state.alias("STATE"), municipality.alias("MUNICIPALITY"), "CO_UNIDADE", "n", "p3", "p2", "p1", "p0").rollup(
        "STATE", "MUNICIPALITY", "CO_UNIDADE"
    ).agg(F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in ("p3", "p2", "p1", "p0")], F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    people = F.when(level == 3, F.col("p3")).when(level == 2, F.col("p2")).when(level == 1, F.col("p1")).otherwise(F.col("p0"))
    return agg.select(
        level.cast("int").alias("LEVEL"), "STATE", "MUNICIPALITY", "CO_UNIDADE",
        F.coalesce("n", F.lit(0)).alias("ASSIGNMENTS"), F.coalesce(people, F.lit(0)).alias("PROFESSIONALS"),
    )


def state_summary(facilities: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per managing state and month: listed and staffed facilities,
    professionals, assignments and the public-system share."""
    fs = facilities.select("PERIODO", "CO_UNIDADE", int_code("CO_ESTADO_GESTOR").alias("STATE")).where(
        F.col("STATE").isNotNull() & F.col("CO_UNIDADE").isNotNull()
    ).distinct()
    f = flag("TP_SUS_NAO_SUS")
    per_fac = assignments.groupBy("PERIODO", "CO_UNIDADE").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(f == "S").alias("s"), F.count_if(f.isin("S", "N")).alias("sn")
    )
    with_rows = fs.join(per_fac, ["PERIODO", "CO_UNIDADE"], "left")
    base = with_rows.groupBy("STATE", "PERIODO").agg(
        F.count(F.lit(1)).alias("FACILITIES"),
        F.count_if(F.col("n").isNotNull()).alias("STAFFED_FACILITIES"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ASSIGNMENTS"),
        F.sum("s").alias("s"),
        F.sum("sn").alias("sn"),
    )
    people = assignments.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).select("PERIODO", "CO_UNIDADE", "CO_PROFISSIONAL_SUS")
    staff = fs.join(gathered(people, "PERIODO", "CO_UNIDADE").distinct(), ["PERIODO", "CO_UNIDADE"])
    person = ("STATE", "PERIODO", "CO_PROFISSIONAL_SUS")
    prof = gathered(staff.select(*person), *person).distinct().groupBy("STATE", "PERIODO").agg(F.count(F.lit(1)).alias("PROFESSIONALS"))
    out = base.join(prof, ["STATE", "PERIODO"], "left")
    return out.select(
        "STATE",
        "PERIODO",
        "FACILITIES",
        "STAFFED_FACILITIES",
        F.coalesce("PROFESSIONALS", F.lit(0)).alias("PROFESSIONALS"),
        "ASSIGNMENTS",
        F.when(F.col("sn") > 0, F.col("s") / F.col("sn")).alias("SUS_SHARE"),
    )


def occupation_mix(workforce: DataFrame) -> DataFrame:
    """Per municipality and occupation of the curated workforce: assignments,
    professionals and the share of the municipality's assignments."""
    agg = workforce.groupBy("CO_MUNICIPIO", "CO_CBO").agg(
        F.min("DS_ATIVIDADE_PROFISSIONAL").alias("DS_ATIVIDADE_PROFISSIONAL"),
        F.count(F.lit(1)).alias("ASSIGNMENTS"),
        F.count_distinct("CO_PROFISSIONAL_SUS").alias("PROFESSIONALS"),
    )
    total = F.sum("ASSIGNMENTS").over(Window.partitionBy("CO_MUNICIPIO"))
    return agg.withColumn("SHARE", F.col("ASSIGNMENTS") / total)


def per_capita(workforce: DataFrame, population: DataFrame) -> DataFrame:
    """Professionals per 1,000 inhabitants for each municipality of the
    population lookup, from the curated workforce."""
    pop = population.where(F.col("co_municipio").rlike(r"^[0-9]+$")).groupBy(
        F.col("co_municipio").try_cast("int").alias("CO_MUNICIPIO")
    ).agg(
        F.min("no_municipio").alias("NO_MUNICIPIO"),
        F.sum(F.col("populacao").try_cast("long")).alias("POPULACAO"),
    )
    people = workforce.where(F.col("CO_PROFISSIONAL_SUS").isNotNull()).select(
        int_code("CO_MUNICIPIO").alias("CO_MUNICIPIO"), "CO_PROFISSIONAL_SUS"
    ).groupBy("CO_MUNICIPIO").agg(F.count_distinct("CO_PROFISSIONAL_SUS").alias("PROFESSIONALS"))
    out = pop.join(people, "CO_MUNICIPIO", "left").withColumn("PROFESSIONALS", F.coalesce("PROFESSIONALS", F.lit(0)))
    return out.select(
        "CO_MUNICIPIO",
        "NO_MUNICIPIO",
        "POPULACAO",
        "PROFESSIONALS",
        F.when(F.col("POPULACAO") != 0, F.col("PROFESSIONALS") * 1000.0 / F.col("POPULACAO")).alias("PER_1000"),
    )


def catalogued(services: DataFrame, classes: DataFrame) -> DataFrame:
    """Service rows whose (service, class) pair is in the class catalogue."""
    keys = classes.select(
        F.col("CO_SERVICO_ESPECIALIZADO").alias("CO_SERVICO"), F.col("CO_CLASSIFICACAO_SERVICO").alias("CO_CLASSIFICACAO")
    ).distinct()
    return services.join(keys, ["CO_SERVICO", "CO_CLASSIFICACAO"], "left_semi")


def service_coverage(in_state: DataFrame, services: DataFrame, classes: DataFrame) -> DataFrame:
    """Per municipality and service: in-state facilities offering any class
    of the service, and the distinct classes offered."""
    fac = in_state.select("CO_UNIDADE", "CO_MUNICIPIO").distinct()
    offered = catalogued(services, classes).select("CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO")
    return fac.join(offered, "CO_UNIDADE").groupBy("CO_MUNICIPIO", "CO_SERVICO").agg(
        F.count_distinct("CO_UNIDADE").alias("FACILITIES"), F.count_distinct("CO_CLASSIFICACAO").alias("CLASSES")
    )


def missing_services(municipalities: DataFrame, classes: DataFrame, coverage: DataFrame, prefix: str = "35") -> DataFrame:
    """Each municipality of the state and catalogue service that no in-state
    facility of the municipality offers.

    The catalogue's services are one small list, which every municipality is
    given in full before the services on offer are taken away.
    """
    services = classes.agg(F.array_sort(F.collect_set("CO_SERVICO_ESPECIALIZADO"))).scalar()
    mun = municipalities.where(F.col("CO_MUNICIPIO").startswith(prefix)).groupBy("CO_MUNICIPIO").agg(
        F.min("NO_MUNICIPIO").alias("NO_MUNICIPIO")
    )
    grid = mun.withColumn("services", services).withColumn("CO_SERVICO", F.explode("services"))
    return grid.join(coverage.select("CO_MUNICIPIO", "CO_SERVICO"), ["CO_MUNICIPIO", "CO_SERVICO"], "left_anti").select(
        "CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SERVICO"
    )


def rank_by_workforce(workforce: DataFrame, k: int = 10) -> DataFrame:
    """The k facilities of each municipality with most distinct professionals,
    ties sharing a rank."""
    heads = workforce.groupBy("CO_MUNICIPIO", "CO_UNIDADE").agg(F.count_distinct("CO_PROFISSIONAL_SUS").alias("HEADCOUNT"))
    ranked = heads.withColumn("RANK", F.rank().over(Window.partitionBy("CO_MUNICIPIO").orderBy(F.desc("HEADCOUNT"))).cast("int"))
    return ranked.where(F.col("RANK") <= k)


def service_profile(services: DataFrame, classes: DataFrame) -> DataFrame:
    """Per facility and month: sorted catalogue services and class keys."""
    rows = catalogued(services.where(F.col("CO_UNIDADE").isNotNull()), classes)
    agg = rows.groupBy("CO_UNIDADE", "PERIODO").agg(
        F.array_sort(F.collect_set("CO_SERVICO")).alias("SERVICES"),
        F.array_sort(F.collect_set(F.concat_ws("-", "CO_SERVICO", "CO_CLASSIFICACAO"))).alias("CLASS_KEYS"),
    )
    return agg.withColumn("N_CLASSES", F.size("CLASS_KEYS"))


def headcount_revisions(assignments: DataFrame) -> DataFrame:
    """Distinct professionals per state and month as known at the end of each
    later month, with the change against the month before.

    A professional is known from the first arrival of any of their rows on, so
    each is counted once, in the month of that arrival, and the counts known later
    are running sums; nothing is counted anew for each month."""
    arrival = F.date_format("DT_CARGA", "yyyyMM")
    last = assignments.agg(month_index(F.max(arrival))).first()[0]
    rows = assignments.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull())
    first = rows.groupBy(state_prefix("CO_UNIDADE").alias("STATE"), "PERIODO", "CO_PROFISSIONAL_SUS").agg(F.min("DT_CARGA").alias("DT_CARGA"))
    opening = month_index("PERIODO") + 1
    known = first.groupBy("STATE", "PERIODO", F.greatest(month_index(arrival), opening).alias("_at")).agg(F.count(F.lit(1)).alias("_new"))
    months = F.explode(F.when(opening <= F.lit(last), F.sequence(opening, F.lit(last))))
    grid = known.select("STATE", "PERIODO").distinct().withColumn("_at", months)
    earlier = Window.partitionBy("STATE", "PERIODO").orderBy("_at")
    new = F.coalesce("_new", F.lit(0))
    return grid.join(known, ["STATE", "PERIODO", "_at"], "left").select(
        "STATE",
        "PERIODO",
        period_from_index("_at").alias("KNOWN_AT"),
        F.sum(new).over(earlier).alias("PROFESSIONALS"),
        F.when(F.row_number().over(earlier) > 1, new).alias("REVISION"),
    )


def service_bundles(services: DataFrame, least: int = 5, percent: int = 1) -> DataFrame:
    """Sets of two or more services that at least ``least`` facilities, and
    ``percent`` of those with any service, offer together.

    The sets are found by FP-growth, which Spark distributes by service, so no
    pair of facilities and no unsupported set is ever formed."""
    offered = services.where(F.col("CO_UNIDADE").isNotNull() & F.col("CO_SERVICO").isNotNull())
    baskets = offered.groupBy("CO_UNIDADE").agg(F.collect_set("CO_SERVICO").alias("items")).select("items").persist()
    facilities = baskets.count()
    support = max(least, -(-facilities * percent // 100))
    # half a facility less, so that rounding cannot raise the least count
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (support - 0.5) / max(1, facilities))).fit(baskets)
    found = model.freqItemsets.where(F.col("freq") >= support).select(F.array_sort("items").alias("items"), "freq").persist()
    baskets.unpersist()
    share = F.col("freq") / F.lit(facilities)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("share"))
    bundles = found.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item")).join(single, "item")
    return bundles.groupBy("items", "freq").agg(F.product("share").alias("expected")).select(
        F.array_join("items", "+").alias("SERVICES"),
        F.size("items").alias("SIZE"),
        F.col("freq").alias("FACILITIES"),
        share.alias("SHARE"),
        (share / F.col("expected")).alias("LIFT"),
    )
