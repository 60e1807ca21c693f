"""Groups of near-duplicate documents by the similarity of their shingles.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; linked documents form a group.

1. Documents with equal sets are represented by one of them.
2. Circulant MinHash gives every set 128 coordinates from two permutations of
   the 64-bit numbers: the first scatters the shingles, the second is applied
   again and again to the scattered numbers, shifted further round each time.
   Sets that agree in a band of four coordinates share a bucket.
3. Every set is compared exactly with the first set of its buckets, which
   unites groups of copies without pairing their members.
4. Only buckets that still hold several groups can hide more links. Buckets of
   a few sets are compared pair by pair; in larger ones a prefix filter finds
   the pairs: similar sets share one of their rarest shingles. Either way, a
   short bitmap of each set shows without its shingles how many two sets can
   share at most, so few pairs are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.llm.batches import map_slices
from healthreg.llm.skew import aggregate_for_join
from healthreg.session import checkpoint_root
from healthreg.sources.tables import read_table

SHINGLE_WORDS = 5
# Similarity in percent from which documents are linked.
SIMILAR = 75
# At similarity 0.75, a pair shares none of the bands once in 200,000 cases.
BANDS, ROWS = 32, 4

# In a bucket of up to so many sets all pairs of different groups are compared.
PAIRED_SETS = 8

# A pair is left out at a shingle if the sets also share one of so many before it.
EARLIER_SHINGLES = 16

# Bits of a set's bitmap, a multiple of 64.
PARITY_BITS = 512

# Odd 64-bit multipliers and the shift between two coordinates.
SCATTER, PERMUTE, CHAIN = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))
SHIFT = np.uint64(0xA0761D6478BD642F)
HALF = np.uint64(32)


def _permute(x: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    x = (x ^ (x >> HALF)) * multiplier
    return x ^ (x >> HALF)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text. Words are
    separated by ASCII white space and compared with A-Z in lower case; fewer
    than five words are one shingle."""
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    count = len(words) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = _permute(shingles + hashes[i : i + count], CHAIN)
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash coordinates of non-empty sets, one row each."""
    scattered = _permute(np.concatenate(sets), SCATTER)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    result = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS):
        result[:, k] = np.minimum.reduceat(_permute(scattered, PERMUTE), starts)
        scattered += SHIFT
    return result


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One bucket key for every band of coordinates."""
    bands = coordinates.reshape(len(coordinates), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(coordinates), 1), np.uint64)
    for row in range(ROWS):
        keys = _permute(keys + bands[:, :, row], CHAIN)
    return keys.astype(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """Set size, a fingerprint of the set and the bucket keys of every row."""

    def work(batch):
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        filled = [s for s in sets if len(s)]
        keys = iter(band_keys(signatures(filled)) if filled else ())
        return [
            [len(s) for s in sets],
            [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            [next(keys) if len(s) else None for s in sets],
        ]

    return map_slices(docs.select("doc_id", "text"), "n long, print binary, keys array<long>", lambda: work)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For every value of the shingles' lowest bits, whether an odd number of
    them has it. Two sets differ in at least as many shingles as their bitmaps
    differ in bits."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets (node, shingles, parity) of the documents in ``wanted``."""

    def work(batch):
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)), [parities(s) for s in sets]]

    chosen = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node", "left_semi")
    return map_slices(chosen, "shingles array<long>, parity array<long>", lambda: work, ["node"])


def _similar(shared: Column, a: Column, b: Column) -> Column:
    return 100 * shared >= SIMILAR * (a + b - shared)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(right, "b").join(left, "a")
    return both.where(_similar(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, least) for all nodes of the links (a, b) with a < b: the smallest
    node that can be reached.

    Every node's larger neighbours are linked to its least neighbour, then its
    smaller ones, until each node is linked to the least one of its group only.
    """
    links = links.distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        least = aggregate_for_join(both, "a", F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        lowest = aggregate_for_join(larger, "b", F.min("a").alias("m"))
        smaller = larger.join(lowest, "b").select(F.explode(F.array(F.struct("m", F.col("a").alias("b")), F.struct("m", "b"))).alias("l"))
        after = smaller.select(F.col("l.m").alias("a"), F.col("l.b").alias("b")).where("a < b").distinct().checkpoint()
        same = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if after.agg(F.count(F.lit(1)), same).first() == links.agg(F.count(F.lit(1)), same).first():
            return after.select(F.col("b").alias("node"), F.col("a").alias("least"))
        links = after


def _hidden_pairs(buckets: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups in one bucket that may be similar."""
    grouped = buckets.join(groups, "node", "left").withColumn("least", F.coalesce("least", "node"))
    mixed = aggregate_for_join(grouped, "key", F.min("least").alias("x"), F.max("least").alias("y")).where("x < y").select("key")
    open_ = grouped.join(mixed, "key", "left_semi").select("key", "node", "least", "n", "size").checkpoint()
    small = open_.where(F.col("size") <= PAIRED_SETS).select("key", "node", "least", "n")
    rare = _rare_shingles(open_.where(F.col("size") > PAIRED_SETS).select("node", "least", "n").distinct(), sets)
    parity = sets.select("node", "parity")
    small = small.withColumn("earlier", F.array().cast("array<long>"))
    return _across_groups(small.join(parity, "node"), "key").union(_across_groups(rare.join(parity, "node"), "token")).distinct()


def _across_groups(rows: DataFrame, key: str) -> DataFrame:
    """Pairs of different groups with the same key whose sizes and bitmaps
    allow them to be similar. Copies share long runs of keys; where two sets have
    one in common among their ``earlier`` ones, they have already met."""
    left = rows.select(
        key, F.col("node").alias("a"), F.col("least").alias("x"), F.col("n").alias("p"), F.col("parity").alias("v"), F.col("earlier").alias("s")
    )
    right = rows.select(
        key, F.col("node").alias("b"), F.col("least").alias("y"), F.col("n").alias("q"), F.col("parity").alias("w"), F.col("earlier").alias("t")
    )
    p, q = F.col("p"), F.col("q")
    differing = sum((F.bit_count(F.col("v")[i].bitwiseXOR(F.col("w")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    fitting = (F.col("a") < F.col("b")) & (F.col("x") != F.col("y")) & _similar(F.least(p, q), p, q)
    possible = fitting & _similar((p + q - differing) / 2, p, q) & ~F.arrays_overlap("s", "t")
    return left.join(right, key).where(possible).select("a", "b")


def _rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles by which similar sets among ``nodes`` find each other.

    A set that is similar to another shares a shingle with it among its
    ``n - ceil(0.75 n) + 1`` rarest ones. Shingles of a single set, the rarest of
    all, pair nothing but take up places. ``earlier`` holds the shingles just
    before each, in the order that all sets have in common.
    """
    tokens = nodes.join(sets, "node").select("node", "least", "n", F.explode("shingles").alias("token"))
    common = aggregate_for_join(tokens, "token", F.count(F.lit(1)).alias("f")).where("f > 1")
    ordered = tokens.join(common, "token").groupBy("node", "least", "n").agg(F.sort_array(F.collect_list(F.struct("f", "token"))).alias("t"))
    places = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100) + 1 - (F.col("n") - F.size("t"))
    rare = ordered.where(places > 0).select("node", "least", "n", F.slice("t.token", F.lit(1), places.cast("int")).alias("t"))
    first = F.greatest(F.lit(0), F.col("i") - EARLIER_SHINGLES)
    return rare.select("node", "least", "n", "t", F.posexplode("t").alias("i", "token")).select(
        "token", "node", "least", "n", F.slice("t", first + 1, F.col("i") - first).alias("earlier")
    )


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    marks the document of that id. Texts that are NULL, empty or blank are
    linked with nothing. Rows that share a ``doc_id`` count as one document.
    Rows without one stay on their own, with a NULL ``component_id``, and are kept.
    """
    checkpoint_root(docs.sparkSession)
    rows = _sketches(docs).checkpoint()
    named = rows.where("doc_id is not null and n > 0")
    equal = aggregate_for_join(named, "print", F.min("doc_id").alias("node"))
    single = named.join(equal, "print").where("doc_id = node").select("node", "n", F.explode("keys").alias("key"))
    first = aggregate_for_join(
        single, "key", F.min("node").alias("a"), F.min_by("n", "node").alias("m"), F.count(F.lit(1)).alias("size")
    ).where("size > 1")
    buckets = single.join(first, "key").checkpoint()
    sets = _sets(docs, buckets.select("node").distinct()).checkpoint()
    # the first set of the most buckets is the likeliest to be similar; sets of
    # too different sizes cannot be
    fitting = _similar(F.least("n", "m"), F.col("n"), F.col("m"))
    met = buckets.where((F.col("a") != F.col("node")) & fitting).groupBy("a", "node").count()
    stars = met.groupBy("node").agg(F.max_by("a", "count").alias("a")).select("a", F.col("node").alias("b"))
    links = _links(stars, sets).checkpoint()
    hidden = _links(_hidden_pairs(buckets, sets, components(links)), sets)
    groups = equal.join(components(links.union(hidden)), "node", "left").select("print", F.coalesce("least", "node").alias("group"))
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("group")), F.col("doc_id"))
    return rows.join(groups, "print", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, root, "documents"))
