"""Deal documents to shards of nearly equal bytes, equal texts together.

Groups of equal texts are put in the order of their text's hash and cut into
contiguous shards. The cuts minimise the largest shard: binary search finds the
smallest capacity with which filling one shard after the other needs no more
than the given number. Within that capacity every shard ends near its fair
share, so a text copied very often leaves the others as even as without it.

The groups stay distributed. The driver sees sums over ranges of the hash, and
splits those ranges further that lie around the cuts, until single groups stand
there. The cuts are then those of the full list of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthreg.session import checkpoint_root
from healthreg.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
# Bits of the hash that tell the first ranges apart, and those of each split.
FIRST_BITS, SPLIT_BITS = 12, 6
# Rows of a shard that one task numbers together, about.
NUMBERED_ROWS = 50_000


class Range(NamedTuple):
    """Groups whose hashes begin with the same bits, down to bit ``shift``."""

    low: int
    shift: int
    size: int
    groups: int


def _sums(groups: DataFrame, shift: int) -> list[Range]:
    sums = groups.groupBy(F.shiftright("key", shift).alias("prefix")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups")
    )
    return [Range(r["prefix"] << shift, shift, r["size"], r["groups"]) for r in sums.collect()]


def fill(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Fill shards in order, each as far as ``capacity`` allows. ``ends`` has
    the running sum of the sizes; returns where each shard ends in the list."""
    cuts, done = [], 0
    for _ in range(shards):
        cuts.append(bisect_right(ends, done + capacity))
        done = ends[cuts[-1] - 1] if cuts[-1] else 0
    return cuts


def least_capacity(ends: list[int], shards: int) -> int:
    """The smallest capacity with which everything fits."""
    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ends, middle, shards)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return low


def fair_share(sizes: list[int], shards: int) -> int:
    """What a shard holds when every group larger than that has its own."""
    rest, large = sum(sizes), 0
    for size in sorted(sizes, reverse=True)[: shards - 1]:
        if size * (shards - large) <= rest:
            break
        rest, large = rest - size, large + 1
    return max(1, -(-rest // (shards - large)))


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Where shards near the fair share end, none above ``capacity`` and none
    empty while there are groups for all."""
    n, share = len(sizes), fair_share(sizes, shards)
    ends = [0, *accumulate(sizes)]
    # a group above the share counts as one share: it fills a shard by itself
    level = [0, *accumulate(min(size, share) for size in sizes)]
    large = [i for i, size in enumerate(sizes) if size > share]
    last = fill(list(accumulate(reversed(sizes))), capacity, shards)
    cuts, cut = [], 0
    for left in range(shards - 1, 0, -1):
        target = (level[-1] - level[cut]) / (left + 1)
        # what lies before the next large group is dealt evenly by itself
        wall = next((i for i in large if i > cut), n) if cut not in large else min(n, cut + 1)
        before = level[wall] - level[cut]
        target = level[cut] + before / max(1, round(before / max(1, target)))
        near = bisect_left(level, target)
        if near and target - level[near - 1] < level[near] - target:
            near -= 1
        least = min(n, max(cut + 1, n - last[left - 1]))
        most = min(bisect_right(ends, ends[cut] + capacity) - 1, max(least, n - left))
        cut = min(max(near, least), most)
        cuts.append(cut)
    return [*cuts, n]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The least key of every shard after the first; ``groups`` has ``key`` and
    ``size``. Fewer come back when there are fewer groups than shards."""
    ranges = sorted(_sums(groups, 64 - FIRST_BITS))
    while ranges:
        sizes = [r.size for r in ranges]
        ends = list(accumulate(sizes))
        best = least_capacity(ends, shards)
        cuts = even_cuts(sizes, best, shards)
        backward = [len(ranges) - 1 - i for i in fill(list(accumulate(reversed(sizes))), best, shards)]
        # Groups above the fair share must stand alone, and so must those beside
        # the cuts.
        share = fair_share(sizes, shards)
        split = {r for r in ranges if r.groups > 1 and r.size > share}
        split.update(ranges[j] for i in cuts for j in (i - 1, i) if 0 <= j < len(ranges) and ranges[j].groups > 1)
        # With single groups behind the cuts of this capacity and of the next
        # smaller one, finer ranges would change neither. Cuts move as ranges
        # split, later ones more, so ranges next to them are split as well.
        for tried in (fill(ends, best, shards), fill(ends, best - 1, shards), backward):
            if any(0 <= i < len(ranges) and ranges[i].groups > 1 for i in tried):
                for k, i in enumerate(tried):
                    around = range(max(0, i - k), min(i + k + 1, len(ranges)))
                    split.update(ranges[j] for j in around if ranges[j].groups > 1)
        if not split:
            return [ranges[i].low for i in cuts[:-1] if i < len(ranges)]
        finer = [r for r in ranges if r not in split]
        for shift in {r.shift for r in split}:
            parents = [(r.low >> shift,) for r in split if r.shift == shift]
            chosen = F.broadcast(groups.sparkSession.createDataFrame(parents, "parent long"))
            inside = groups.join(chosen, F.shiftright("key", shift) == F.col("parent"), "left_semi")
            finer += _sums(inside, max(0, shift - SPLIT_BITS))
        ranges = sorted(finer)
    return []


def deal_to_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs``.

    A row weighs the UTF-8 bytes of its text plus 16. Rows of equal text share a
    shard, as do all rows without one, so a text copied very often can make its
    shard larger than the others, which stay nearly equal. Slots number the rows of a shard from 0
    without gaps. Repeated rows get slots of their own.
    """
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64("text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES).cast("long")
    groups = docs.groupBy(key.alias("key")).agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("n")).checkpoint()
    starts = shard_starts(groups, shards)
    shard = F.lit(0)
    for start in starts:
        shard = shard + (F.col("key") >= F.lit(start)).cast("int")
    n = groups.agg(F.sum("n")).first()[0] or 0
    return _numbered(docs.select(F.struct("*").alias("row"), key.alias("key")).select("row", shard.alias("shard")), docs.columns, n, shards)


def _numbered(rows: DataFrame, columns: list[str], n: int, shards: int) -> DataFrame:
    """Number the rows of each shard. Rows are spread over parts by their id,
    each part is numbered on its own and starts where the one before ends."""
    parts = 1 + n // (shards * NUMBERED_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(parts)))
    counts = rows.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    offsets = counts.select("shard", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row.doc_id")) - 1
    placed = rows.withColumn("place", place).join(offsets, ["shard", "part"])
    kept = [F.col("row")[c].alias(c) for c in columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("before") + F.col("place")).alias("slot"))


def text_crc32(text: str | Column) -> Column:
    """Unsigned checksum of a text's UTF-8 bytes; 0 without a text."""
    return F.crc32(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with size and checksum of its text."""
    dealt = deal_to_shards(read_table(spark, root, "documents").select("doc_id", "text"))
    return dealt.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        text_crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
