"""How long professionals stay, and why they join or leave the curated workforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthreg.functions.periods import month_index, period_from_index
from healthreg.operators.curate import state_code
from healthreg.operators.skew import aggregate_for_join

# The checks that an assignment passes on its way into the curated workforce, in
# order. A professional's cause is the last one at which any assignment fails.
CAUSES = (
    "no_assignment", "facility_unlisted", "other_state", "unreadable_state", "municipality_unknown", "occupation_unknown",
    "professional_unlisted",
)
CURATED = len(CAUSES)


def retention(assignments: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per occupation, of the share of spells at a facility
    that last longer than T months.

    A spell is a run of consecutive months of a professional at a facility. Those
    that begin in the table's first month are left out, as they may be older;
    those that reach its last month count as at risk, but not as ended. A spell
    has the occupation of most of its months, the smallest code among equals.
    """
    first, last = assignments.select(month_index("PERIODO").alias("i")).agg(F.min("i"), F.max("i")).first()
    months = assignments.where("CO_PROFISSIONAL_SUS is not null and CO_UNIDADE is not null").groupBy(
        "CO_PROFISSIONAL_SUS", "CO_UNIDADE", month_index("PERIODO").alias("IDX")
    ).agg(F.collect_set("CO_CBO").alias("CODES"))
    place = ["CO_PROFISSIONAL_SUS", "CO_UNIDADE"]
    runs = months.withColumn("RUN", F.col("IDX") - F.row_number().over(Window.partitionBy(*place).orderBy("IDX")))
    by_code = runs.select(*place, "RUN", "IDX", F.explode_outer("CODES").alias("CO_CBO")).groupBy(*place, "RUN", "CO_CBO").agg(
        F.min("IDX").alias("a"), F.max("IDX").alias("b"), F.count(F.lit(1)).alias("n")
    )
    spells = by_code.groupBy(*place, "RUN").agg(
        F.min("a").alias("a"),
        F.max("b").alias("b"),
        F.min(F.struct(F.col("CO_CBO").isNull(), -F.col("n"), "CO_CBO")).getField("CO_CBO").alias("CO_CBO"),
    ).where(F.col("a") > F.lit(first))
    lengths = spells.groupBy("CO_CBO", (F.col("b") - F.col("a") + 1).cast("int").alias("T")).agg(
        F.count(F.lit(1)).alias("SPELLS"), F.count_if(F.col("b") < F.lit(last)).alias("ENDED")
    )
    # One row for every T, also where no spell has exactly that length.
    steps = lengths.groupBy("CO_CBO").agg(F.explode(F.sequence(F.lit(1), F.max("T"))).alias("T"))
    every = lengths.unionByName(steps.select("CO_CBO", "T", F.lit(0).alias("SPELLS"), F.lit(0).alias("ENDED"))).groupBy("CO_CBO", "T").agg(
        F.sum("SPELLS").alias("SPELLS"), F.sum("ENDED").alias("ENDED")
    )
    occupation = Window.partitionBy("CO_CBO")
    at_risk = every.withColumn("AT_RISK", F.sum("SPELLS").over(occupation.orderBy(F.desc("T"))))
    staying = F.product(1 - F.col("ENDED") / F.col("AT_RISK")).over(occupation.orderBy("T"))
    return at_risk.select("CO_CBO", "T", "AT_RISK", "ENDED", staying.alias("STAYING"))


def change_causes(
    assignments: DataFrame, facilities: DataFrame, municipalities: DataFrame, occupations: DataFrame, professionals: DataFrame, state: int = 35
) -> DataFrame:
    """Professionals in the curated workforce of only one of two consecutive
    months, with the reason why the other month lacks them (see ``CAUSES``).

    Every professional and month gets the furthest check that an assignment of
    theirs reaches; neighbouring months are then compared in one window.
    """
    known = municipalities.select(F.col("CO_MUNICIPIO").alias("CO_MUNICIPIO_GESTOR")).distinct().withColumn("KNOWN", F.lit(True))
    code = state_code()
    reached = (
        F.when(code.isNull(), CAUSES.index("unreadable_state"))
        .when(code != state, CAUSES.index("other_state"))
        .when(F.col("KNOWN").isNull(), CAUSES.index("municipality_unknown"))
        .otherwise(CURATED)
    )
    places = aggregate_for_join(
        facilities.where("CO_UNIDADE is not null").join(known, "CO_MUNICIPIO_GESTOR", "left"), ["PERIODO", "CO_UNIDADE"], F.max(reached).alias("PLACE")
    )
    listed_codes = occupations.select("CO_CBO").distinct().withColumn("LISTED", F.lit(True))
    step = (
        F.when(F.col("PLACE").isNull(), CAUSES.index("facility_unlisted"))
        .when(F.col("PLACE") < CURATED, F.col("PLACE"))
        .when(F.col("LISTED").isNull(), CAUSES.index("occupation_unknown"))
        .otherwise(CURATED)
    )
    person = ["PERIODO", "CO_PROFISSIONAL_SUS"]
    furthest = (
        assignments.where("CO_PROFISSIONAL_SUS is not null").select(*person, "CO_UNIDADE", "CO_CBO")
        .join(places, ["PERIODO", "CO_UNIDADE"], "left").join(listed_codes, "CO_CBO", "left")
        .groupBy(*person).agg(F.max(step).alias("STEP"))
    )
    named = professionals.select(*person).distinct().withColumn("NAMED", F.lit(True))
    unnamed = (F.col("STEP") == CURATED) & F.col("NAMED").isNull()
    steps = furthest.join(named, person, "left").select(
        "CO_PROFISSIONAL_SUS",
        month_index("PERIODO").alias("IDX"),
        F.when(unnamed, CAUSES.index("professional_unlisted")).otherwise(F.col("STEP")).alias("STEP"),
    )

    history = Window.partitionBy("CO_PROFISSIONAL_SUS").orderBy("IDX")

    def neighbour(shifted, distance: int):
        same = shifted("IDX").over(history) == F.col("IDX") + distance
        return F.when(same, shifted("STEP").over(history)).otherwise(0)

    changes = steps.select("*", neighbour(F.lag, -1).alias("BEFORE"), neighbour(F.lead, 1).alias("AFTER")).where(F.col("STEP") == CURATED).select(
        "CO_PROFISSIONAL_SUS",
        F.explode(F.array(
            F.struct(F.col("IDX"), F.lit("joined").alias("CHANGE"), F.col("BEFORE").alias("STEP")),
            F.struct((F.col("IDX") + 1).alias("IDX"), F.lit("left").alias("CHANGE"), F.col("AFTER").alias("STEP")),
        )).alias("c"),
    ).select("CO_PROFISSIONAL_SUS", "c.*").where(F.col("STEP") < CURATED)
    months = assignments.select(month_index("PERIODO").alias("IDX")).distinct()
    compared = months.join(months.select((F.col("IDX") + 1).alias("IDX")), "IDX", "left_semi")
    return changes.join(compared, "IDX", "left_semi").select(
        period_from_index("IDX").alias("PERIODO"), "CO_PROFISSIONAL_SUS", "CHANGE", F.get(F.array(*map(F.lit, CAUSES)), F.col("STEP")).alias("CAUSE")
    )
