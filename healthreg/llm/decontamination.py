"""Find benchmark questions and answers inside documents.

Texts are compared as words: runs of digits, letters and non-ASCII characters,
with A-Z in lower case. Every run of 13 words of a benchmark item is a
pattern of one Aho-Corasick automaton over word numbers, which passes over a
document once. Positions map back to the characters of the original text.
"""

from __future__ import annotations

import math
import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.llm.batches import map_slices
from healthreg.sources.tables import read_table

WINDOW = 13
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lower-cases A-Z and blanks every other ASCII character that is no word
# character. In UTF-8 all bytes of other characters lie above ASCII.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
# Bytes of benchmark text that go into one automaton. A larger benchmark is
# split, and documents pass one automaton after the other.
AUTOMATON_BYTES = 8 * 2**20

FOUND = (
    "n_words long, items array<string>, "
    "passages array<struct<first_word: int, end_word: int, start: int, end: int>>"
)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(TO_WORDS).split()


class Patterns:
    """Word runs of the benchmark items, searched in one pass."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            if numbers:
                for i in range(max(1, len(numbers) - window + 1)):
                    owners.setdefault(numbers[i : i + window], set()).add(item)
        for pattern, names in owners.items():
            self.automaton.add_word(pattern, (len(pattern), names))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged word ranges covered by patterns, and the items they are from."""
        ranges: list[list[int]] = []
        items: set[str] = set()
        number = self.numbers.get
        if not self.numbers:
            return ranges, items
        hits = [(end + 1 - size, end + 1, names) for end, (size, names) in self.automaton.iter(tuple([number(w, 0) for w in words]))]
        for first, end, names in sorted(hits, key=lambda h: h[:2]):
            items |= names
            if ranges and first <= ranges[-1][1]:
                ranges[-1][1] = max(ranges[-1][1], end)
            else:
                ranges.append([first, end])
        return ranges, items


def merge_passages(passages: list[dict]) -> list[dict]:
    """Join passages that overlap or touch."""
    merged: list[dict] = []
    for p in sorted(passages, key=lambda p: p["first_word"]):
        if merged and p["first_word"] <= merged[-1]["end_word"]:
            if p["end_word"] > merged[-1]["end_word"]:
                merged[-1] |= {"end_word": p["end_word"], "end": p["end"]}
        else:
            merged.append(dict(p))
    return merged


def _search(docs: DataFrame, items: list[tuple[str, str]], keep: list[str], further: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def start():
        patterns = Patterns(shared.value)

        def look(text: str | None, before: dict | None):
            words = words_of(text or "")
            ranges, names = patterns.find(words)
            passages = []
            if ranges:
                at = [m.span() for m in WORD.finditer(text)]
                passages = [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in ranges]
            if before:
                names = names.union(before["items"])
                passages = merge_passages(passages + before["passages"])
            return len(words), sorted(names), passages

        def work(batch):
            texts = batch.column("text").to_pylist()
            before = batch.select(["items", "passages"]).to_pylist() if further else [None] * len(texts)
            return list(zip(*map(look, texts, before)))

        return work

    return map_slices(docs, FOUND, start, keep)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Search every row of ``docs`` for the items of ``benchmark``.

    An item of fewer than 13 words, but not none, is one pattern. Adds to the
    columns ``keep`` (all by default):

    * ``n_words`` and ``n_hit``: words, and words inside any occurrence;
    * ``items``: ids of the items found, as sorted strings;
    * ``passages``: what was found, as word and character ranges;
    * ``contaminated``: whether at least a twentieth of the words are hit.

    NULL and empty texts have no words and are clean. Items without an id or
    text are ignored; repeated items count once.
    """
    keep = list(docs.columns if keep is None else keep)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / AUTOMATON_BYTES))
    found = docs.select(*dict.fromkeys([*keep, "text"]))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        last = part == parts - 1
        found = _search(found, [tuple(r) for r in chosen.collect()], keep if last else found.columns, part > 0)
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text every document holds."""
    found = find_benchmark_text(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "passages",
    )
