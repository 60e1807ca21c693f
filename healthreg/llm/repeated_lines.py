"""Remove passages that occur earlier in the corpus, line by line.

A passage counts as repeated when three consecutive lines of it are. Windows
of three lines overlap, so a longer repeated passage is covered window by
window, and the covered lines are cut out as merged ranges.

A line ends at a line break. Paragraphs written as one long line are broken
further, where their words decide: after the word that ranks lowest among its
neighbours. A passage is so broken alike wherever it begins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.llm.skew import aggregate_for_join
from healthreg.session import checkpoint_root
from healthreg.sources.tables import read_table

WINDOW = 3
# A line ends after a word that ranks lowest among so many on either side.
REACH = 4
# Words of a line at most, for text that repeats itself and has no lowest word.
# A multiple of every period up to REACH, so that such lines are equal.
LONGEST = 24
# Rank of a word before a line break, below all others.
LINE_END = -(2**40)


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, although lambdas inside
    ``function`` use it for every element."""
    return F.get(F.transform(F.array(value), function), 0)


def _ranks(words: Column) -> Column:
    """A rank for every word by itself and the one before; the last words of
    sentences rank below others, so that lines end there if they can."""

    def rank(word: Column, i: Column) -> Column:
        sentence = word.contains(". ") | word.contains("! ") | word.contains("? ")
        value = F.hash(word, F.get(words, i - 1)) - F.when(sentence, F.lit(2**32)).otherwise(F.lit(0))
        return F.when(word.contains("\n"), F.lit(LINE_END)).otherwise(value)

    return F.transform(words, rank)


def _joined(words: Column) -> Column:
    """The words of a text joined to lines."""

    def starts(ranks: Column) -> Column:
        def next_start(rank: Column, i: Column) -> Column:
            beside = [c for k in range(1, REACH + 1) for c in (rank < F.get(ranks, i - k), rank <= F.get(ranks, i + k))]
            return F.when((rank == LINE_END) | reduce(and_, beside), i + 1)

        # a line break at the end of the text starts no line
        found = F.filter(F.transform(ranks, next_start), lambda start: start < F.size(words))
        return F.concat(F.array(F.lit(0)), found)

    def end(starts: Column, i: Column) -> Column:
        return F.coalesce(F.get(starts, i + 1), F.size(words))

    def shortened(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda start, i: F.sequence(start, end(starts, i) - 1, F.lit(LONGEST))))

    def lines(starts: Column) -> Column:
        return F.transform(starts, lambda start, i: F.array_join(F.slice(words, start + 1, end(starts, i) - start), ""))

    joined = _bound(_bound(_bound(_ranks(words), starts), shortened), lines)
    return F.when(F.size(words) > 0, joined).otherwise(words)


def lines_of(text: str | Column) -> Column:
    """The lines of a text with their white space; joined they are the text."""
    return _bound(F.regexp_extract_all(text, F.lit(r"\S+\s*|\s+"), 0), _joined)


def _windows(docs: DataFrame) -> DataFrame:
    """Every window of three lines, known by the 64-bit hash ``key``. Texts are
    taken apart once; what is read again are the hashes."""
    hashes = F.transform(lines_of("text"), lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r\n"))))

    def keys(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))
        return F.when(F.size(h) >= WINDOW, windows)

    hashed = docs.select("doc_id", F.hash("text").alias("version"), _bound(hashes, keys).alias("keys"))
    return hashed.checkpoint().select("doc_id", "version", F.posexplode("keys").alias("line", "key"))


def _later(windows: Column) -> Column:
    """The lines to remove from one text: those of windows that an earlier
    document holds, and of windows that stand further up in the text, but for
    lines that these have in common."""

    def lines(w: Column) -> Column:
        def covered(x: Column, i: Column) -> Column:
            before, last = F.get(w, i - 1), x["line"] + WINDOW - 1
            again = F.when(before["key"] == x["key"], F.sequence(F.greatest(x["line"], before["line"] + WINDOW), last))
            return F.coalesce(F.when(~x["own"], F.sequence(x["line"], last)), again, F.array().cast("array<int>"))

        return F.array_distinct(F.flatten(F.transform(w, covered)))

    return _bound(F.sort_array(windows), lines)


def _without(text: Column, removed: Column) -> Column:
    """The text without the lines ``removed``."""

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "")

    return _bound(lines_of(text), left)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every later occurrence of a repeated passage cut out.

    The first occurrence, by ``doc_id`` and then by position, stays. Texts
    without repeated windows, with fewer than three lines, empty or NULL stay as
    they are; a text that is all repetition becomes empty. Rows that share a
    ``doc_id`` are one document delivered again and are not compared with each
    other; nor are rows without one, which come last. All columns are kept, and
    ``n_removed`` counts the removed lines.
    """
    checkpoint_root(docs.sparkSession)
    windows = _windows(docs)
    repeated = aggregate_for_join(windows, "key", F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = windows.join(repeated.select("key", "first"), "key").select(
        F.col("doc_id").alias("_doc"),
        F.col("version").alias("_version"),
        F.struct("key", "line", F.coalesce(F.col("doc_id") == F.col("first"), F.col("first").isNull()).alias("own")).alias("w"),
    )
    # a set, as rows of one document delivered again bring the same windows
    covered = found.groupBy("_doc", "_version").agg(_later(F.collect_set("w")).alias("removed")).where(F.size("removed") > 0)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        covered, F.col("row.doc_id").eqNullSafe(F.col("_doc")) & F.hash("row.text").eqNullSafe(F.col("_version")), "left"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("removed")))
    kept = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*kept, F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
