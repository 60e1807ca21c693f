"""Judge captured pages by the URL lists that were in force when fetched.

Lists change: domains and single addresses are added and removed at dates. The
dated entries become validity intervals, and every capture is joined with the
intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into (list, rule, valid_from, valid_to).

    ``entries`` has ``list``, ``rule`` (a domain, or a domain with a path),
    ``listed`` (true: added, false: removed) and ``changed_at``. A rule holds
    from its addition until its next change; of changes at one time a removal
    counts. Entries with a NULL are ignored, repeated ones count once.
    """
    rule = F.regexp_replace(F.lower(F.trim("rule")), r"/+$", "")
    changes = entries.select("list", rule.alias("rule"), "listed", "changed_at").dropna()
    changes = changes.groupBy("list", "rule", "changed_at").agg(F.min("listed").alias("listed"))
    ordered = Window.partitionBy("list", "rule").orderBy("changed_at")
    return changes.withColumn("valid_to", F.lead("changed_at").over(ordered)).where("listed").select(
        "list", "rule", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def _rules(host: Column, path: Column) -> Column:
    """Every rule that covers an address: its host, the domains above it, and
    the full address without a query."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.concat(domains, F.array(F.concat(host, F.regexp_replace(F.lower(path), r"/+$", "")))))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the ``lists`` that block to every capture.

    ``captures`` has ``url`` and ``fetched_at``; all its columns are kept. A
    capture without a readable address or fetch time is on no list. Captures
    of one address at one time are judged once, so a host with a large share of
    all captures does not weigh on the join with the lists.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract("url", ADDRESS, 1)), r"\.+$", "")
    address = F.struct(host.alias("host"), F.regexp_extract("url", ADDRESS, 2).alias("path"), F.col("fetched_at").alias("at"))
    rows = captures.select(F.struct("*").alias("row"), address.alias("address"))
    single = rows.select("address").where("address.host != '' and address.at is not null").distinct()
    rules = single.select("address", F.explode(_rules(F.col("address.host"), F.col("address.path"))).alias("rule"))
    active = rules.join(validity_intervals(entries), "rule").where(
        (F.col("address.at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("address.at") < F.col("valid_to")))
    )
    judged = active.groupBy("address").agg(F.sort_array(F.collect_set("list")).alias("found"))
    kept = [F.col("row")[c].alias(c) for c in captures.columns if c not in ("blocked", "lists")]
    return rows.join(judged, "address", "left").select(
        *kept,
        F.col("found").isNotNull().alias("blocked"),
        F.coalesce("found", F.array().cast("array<string>")).alias("lists"),
    )
