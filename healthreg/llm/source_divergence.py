"""How the vocabulary of every source departs from that of its language.

Terms are runs of letters and non-ASCII characters, with A-Z in lower case. Each
language keeps the terms of at least ``LEAST_DOCUMENTS`` documents. A group, one
source in one language, gives each kept term a smoothed share in billionths; so
does the language as a whole. Two sources are as far apart as their shares
differ over all kept terms. A group is marked by the terms whose share exceeds
the language's the most.

A term stands out more the more often its group and the less often its language
holds it, and equals go by text. So a term with k others ahead of it in all three
is not among the first k. Every partition keeps only its terms with fewer such
others (its k-skyband), and the few that are left are ranked exactly.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthreg.llm.batches import SLICE_ROWS
from healthreg.session import checkpoint_root, ship_package
from healthreg.sources.tables import read_table

LEAST_DOCUMENTS = 30
MARKING_TERMS = 50
# Added to every count, so that absent terms have a share too.
SMOOTHING = 5

# Lower-cases A-Z and blanks all other ASCII characters but a-z. In UTF-8 all
# bytes of other characters lie above ASCII.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# Different terms that a task counts before it hands them on.
COUNTED_TERMS = 500_000
# Shares of one block of terms, over all sources of a language.
BLOCK_SHARES = 250_000

GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of every group's terms. ``docs``
    holds lang, source and text without NULLs."""
    ship_package(docs.sparkSession)
    names = [*GROUP, "term", "count", "documents"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                held = documents[lang, source]
                terms = pa.array(list(counts), pa.binary()).cast(pa.string())
                n = len(terms)
                columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms]
                columns += [pa.array(list(counts.values()), pa.int64()), pa.array([held[t] for t in counts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for offset in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(offset, SLICE_ROWS)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                    words = text.translate(TO_TERMS).split()
                    occurrences[lang, source].update(words)
                    documents[lang, source].update(set(words))
                if sum(map(len, occurrences.values())) >= COUNTED_TERMS:
                    yield from hand_on()
        yield from hand_on()

    partial = docs.select(*GROUP, "text").mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return partial.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: str, size: str) -> Column:
    """A term's smoothed share in billionths; decimals keep the product exact."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * ({count} + {SMOOTHING})) div ({size} + {SMOOTHING} * terms)")


def distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language.

    ``kept`` holds the shares of the terms that groups have; ``groups`` the share
    of any other term. Terms are dealt into blocks, and each block adds up its
    part of all distances."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang")) / BLOCK_SHARES))
    sized = groups.withColumn("blocks", blocks.cast("int"))
    of_lang = sized.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    shares = kept.join(of_lang, "lang").select(
        *GROUP, F.pmod(F.hash("term"), "blocks").alias("block"), "term", F.col("share").alias("value")
    )
    absent = sized.select(
        *GROUP, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("string").alias("term"), F.col("absent").alias("value")
    )

    def measure(rows: pd.DataFrame) -> pd.DataFrame:
        source, names = pd.factorize(rows["source"])
        term, terms = pd.factorize(rows["term"])
        value = rows["value"].to_numpy(np.int64)
        table = np.zeros((len(names), len(terms)), np.int64)
        table[source[term < 0]] = value[term < 0, None]
        table[source[term >= 0], term[term >= 0]] = value[term >= 0]
        first, second = np.triu_indices(len(names), 1)
        apart = [np.abs(table[i + 1 :] - table[i]).sum(axis=1) for i in range(len(names) - 1)]
        found = {"lang": rows["lang"].iloc[0], "a": names[first], "b": names[second]}
        return pd.DataFrame(found | {"value": np.concatenate(apart) if apart else np.zeros(0, np.int64)})

    # dealt by block too, or all blocks of a language would stay in one task
    dealt = shares.unionByName(absent).repartition("lang", "block")
    parts = dealt.groupBy("lang", "block").applyInPandas(measure, "lang string, a string, b string, value long")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    halves = parts.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "value")
    return halves.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", both.alias("pair"), "value").select(
        "lang", "pair.source", "pair.item", "value"
    )


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """The rows (lang, source, term, count, total, ...) that, within their group
    and partition, fewer than ``k`` others dominate: by a count as high or
    higher, a total as low or lower and an earlier term."""
    ship_package(terms.sparkSession)

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whatever dominates a row comes before it. Of a row's dominators, the
        # first k are retained themselves, so it is enough to count those.
        group, earlier, totals = None, [], np.zeros(0, np.int64)
        for batch in batches:
            retained = []
            rows = zip(*(batch.column(c).to_pylist() for c in (*GROUP, "term", "total")))
            for i, (lang, source, term, total) in enumerate(rows):
                if (lang, source) != group:
                    group, earlier, totals = (lang, source), [], np.zeros(0, np.int64)
                at = bisect(earlier, term)
                if at < k or np.count_nonzero(totals[:at] <= total) < k:
                    retained.append(i)
                    earlier.insert(at, term)
                    totals = np.insert(totals, at, total)
            yield batch.take(pa.array(retained, pa.int64()))

    ordered = terms.sortWithinPartitions(*GROUP, F.desc("count"), "total", "term")
    return ordered.mapInArrow(retain, terms.schema)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, marking: int = MARKING_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs``.

    Part ``pair`` ranks the language's other sources by distance; part ``term``
    the ``marking`` terms that exceed the language's share the most. NULLs in
    lang, source and text count as empty text; repeated rows count each time. A
    language without a kept term has distances of 0 and no marking terms.
    """
    checkpoint_root(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    of_term = Window.partitionBy("lang", "term")
    counted = count_terms(filled).select(
        *GROUP, "term", "count",
        F.sum("count").over(of_term).alias("total"),
        F.sum("documents").over(of_term).alias("held"),
        (F.min("source").over(of_term) == F.col("source")).alias("first"),
    )
    kept = counted.where(F.col("held") >= least).drop("held").checkpoint()
    languages = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("count").alias("lang_size"))
    sizes = kept.groupBy(*GROUP).agg(F.sum("count").alias("size"))
    groups = (
        filled.select(*GROUP).distinct().join(languages, "lang", "left").join(sizes, GROUP, "left").na.fill(0)
        .withColumn("absent", F.when(F.col("terms") > 0, _share("0", "size")).otherwise(0))
    )
    shares = kept.drop("first").join(groups, GROUP).withColumn("share", _share("count", "size"))
    excess = shares.withColumn("value", F.col("share") - _share("total", "lang_size")).where("value > 0")
    candidates = skyband(excess.select(*GROUP, "term", "count", "total", "value"), marking)
    merged = skyband(candidates.repartition(*GROUP), marking)
    terms = _ranked(merged.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= marking)
    return _ranked(distances(shares, groups), "pair").unionByName(terms)


def document_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of ``documents``, and their marking terms."""
    return audit_sources(read_table(spark, root, "documents"))
