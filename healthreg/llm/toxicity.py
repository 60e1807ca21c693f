"""Score texts for abusive language, misspellings included.

The lexicon is learned from labelled documents. Its terms form a trie that is
intersected with Levenshtein automata: one step of :class:`FuzzyLexicon` per
letter follows every term that the word can still become within the allowed
edits. A term found inside quotation marks, or near a word that reports speech
or mentions a term, counts less than the same term used against somebody.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.llm.batches import map_slices
from healthreg.session import checkpoint_root
from healthreg.sources.tables import read_table

# Labelled rows that the model is fitted on, at most; more are sampled by hash.
TRAINING_ROWS = 50_000
# How many of all words may get into the lexicon by chance. Each of its terms has
# evidence in the training rows, so these bound its size.
CHANCE_TERMS = 10
# A term with fewer letters must be written exactly.
FUZZY_LETTERS = 5
MISSPELT_WEIGHT = 0.8
QUOTED_WEIGHT = 0.2
# Words on either side of a term that tell a quotation from abuse.
CONTEXT = 6

# Words that report speech or mention a term (English, German, French, Spanish).
REPORTING = frozenset(
    "said says quote quoted quotes called wrote word term insult slur "
    "sagte sagt zitat nannte schrieb wort begriff schimpfwort "
    "dit cite citation appelé écrit mot terme insulte "
    "dijo dice cita llamó escribió palabra término insulto".split()
)
OPENING, CLOSING = "\"“„«‘‚", "\"”“»’‘"

TERM = re.compile(r"[^\W_](?:[\w*@$!]*[^\W_])?")
# The same words for Spark's functions.
TERM_SQL = r"(?U)[^\W_](?:[\w*@$!]*[^\W_])?"


class FuzzyLexicon:
    """Trie of terms walked by Levenshtein automata of distance one.

    A state is the set of (trie node, edits used) reachable with the letters
    read so far. States and their transitions are built when first needed.
    """

    DEAD = 0

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self.exceptions = frozenset(exceptions)
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.term.append(None)
            self.term[node] = term
        self.numbers: dict[frozenset, int] = {frozenset(): self.DEAD}
        self.states: list[frozenset] = [frozenset()]
        self.steps: list[dict[str, int]] = [{}]
        self.found: list[tuple[str, int] | None] = [None]
        self.first = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        # a letter of the term left out of the word
        state = state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        key = frozenset(s for s in state if not s[1] or (s[0], 0) not in state)
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            self.steps.append({})
            ends = sorted(
                (edits, self.term[node])
                for node, edits in key
                if self.term[node] and (not edits or len(self.term[node]) >= FUZZY_LETTERS)
            )
            self.found.append((ends[0][1], ends[0][0]) if ends else None)
        return number

    def _step(self, number: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[number]:
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if not edits:
                after.add((node, 1))  # a letter too many
                after.update((other, 1) for other in self.children[node].values())  # a wrong letter
        reached = self.steps[number][letter] = self._number(after) if after else self.DEAD
        return reached

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term within the allowed distance, and that distance."""
        state, steps = self.first, self.steps
        for letter in word:
            after = steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not state:
                return None
        found = self.found[state]
        return None if found and found[1] and word in self.exceptions else found


class Model(NamedTuple):
    severity: dict[str, float]  # by term
    exceptions: tuple[str, ...]  # clean words one edit away from a term
    bias: float
    slope: float


def quoted(text: str, start: int, end: int, before: list[str], after: list[str]) -> bool:
    """Whether the term at ``start:end`` is cited rather than used."""
    if REPORTING.intersection(before, after):
        return True
    left = text[max(0, start - 12 * CONTEXT) : start]
    right = text[end : end + 12 * CONTEXT]
    for opening, closing in zip(OPENING, CLOSING):
        marks = left.count(opening)
        opened = marks % 2 == 1 if opening == closing else left.rfind(opening) > left.rfind(closing)
        if opened and closing in right:
            return True
    return False


def abuse(text: str, lexicon: FuzzyLexicon, severity: dict[str, float]) -> float:
    """Summed severity of the terms in a text, weighted by their context."""
    low = text.lower()
    words = TERM.findall(low)
    hits = {w: m for w in set(words) if (m := lexicon.match(w))}
    if not hits:
        return 0.0
    if len(low) != len(text):  # a few letters change their length
        text = low
    total = 0.0
    for i, place in enumerate(TERM.finditer(low)):
        match = hits.get(words[i])
        if match:
            term, edits = match
            cited = quoted(text, *place.span(), words[max(0, i - CONTEXT) : i], words[i + 1 : i + 1 + CONTEXT])
            total += severity[term] * (MISSPELT_WEIGHT if edits else 1) * (QUOTED_WEIGHT if cited else 1)
    return total


def _with_abuse(docs: DataFrame, severity: dict[str, float], exceptions: Iterable[str], keep: list[str]) -> DataFrame:
    def start():
        lexicon = FuzzyLexicon(severity, exceptions)
        return lambda batch: [[abuse(t, lexicon, severity) if t else 0.0 for t in batch.column("text").to_pylist()]]

    return map_slices(docs, "abuse double", start, keep)


def _training_set(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, copies left out.

    Copies would make every word of a much-copied toxic text look toxic. Two
    documents that share the smallest hash of their five-word runs are taken for
    copies; doing so with two hash functions leaves few of a group.
    """
    chosen = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    words = F.split(F.lower("text"), r"\s+")
    shifted = [F.slice(words, F.lit(i + 1), F.size(words)).alias(f"w{i}") for i in range(5)]
    runs = F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = known.withColumn("first", F.array_min(runs)).withColumn(
        "second", F.array_min(F.transform(runs, lambda h: F.xxhash64(h, F.lit(1))))
    ).checkpoint()
    single = known.groupBy("first").agg(F.min_by(F.struct("doc_id", "second"), "doc_id").alias("d")).select("d.*")
    single = single.groupBy("second").agg(F.min("doc_id").alias("doc_id"))
    return known.join(F.broadcast(single.select("doc_id").distinct()), "doc_id", "left_semi").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn the lexicon and the score's scale from labelled documents."""
    checkpoint_root(docs.sparkSession)
    training = _training_set(docs, labels, rows).checkpoint()
    counts = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return Model({}, (), -1.0, 0.0)  # nothing to tell them apart: no text is called toxic
    words = training.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM_SQL), 0))).alias("word"))
    stats = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    share = toxic / (toxic + clean)
    n = F.col("t") + F.col("c")
    ratio = 2 * (
        F.col("t") * F.log(F.col("t") / (n * share))
        + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (n * (1 - share)))).otherwise(0.0)
    )
    stats = stats.checkpoint()
    # A word without a link to toxicity exceeds this with probability
    # CHANCE_TERMS / words, or one in a thousand when there are few words.
    evidence = 2 * math.log(max(1000.0, stats.count() / CHANCE_TERMS))
    terms = stats.where((F.col("t") > n * share) & (ratio >= evidence)).orderBy("word").collect()
    severity = {r["word"]: math.log((r["t"] + 0.5) / (toxic + 1) * (clean + 1) / (r["c"] + 0.5)) for r in terms}

    def start():
        lexicon = FuzzyLexicon(severity)
        return lambda batch: [[w not in severity and lexicon.match(w) is not None for w in batch.column("word").to_pylist()]]

    near = map_slices(stats.where("c > 0 and c >= t").select("word"), "near boolean", start, ["word"]).where("near")
    exceptions = tuple(sorted(r["word"] for r in near.collect()))
    amount = F.round(F.log1p("abuse"), 2)
    seen = _with_abuse(training, severity, exceptions, ["toxic"]).groupBy(amount.alias("x"), "toxic").count().collect()
    return Model(severity, exceptions, *_logistic([(r["x"], r["toxic"], r["count"]) for r in seen]))


def _logistic(rows: list[tuple[float, int, int]], penalty: float = 0.1) -> tuple[float, float]:
    """Weighted logistic regression on one variable by Newton's method. The
    slope is penalised, as lexicon terms can separate the labels completely."""
    x, y, n = (np.array(c, float) for c in zip(*sorted(rows)))
    design = np.stack([np.ones_like(x), x], 1)
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (n * (y - p)) - penalty * beta
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    Only the text is looked at. NULL and empty texts hold no abuse and get the
    lowest score. ``keep`` names the columns that stay, by default all.
    """
    keep = list(docs.columns if keep is None else keep)
    found = _with_abuse(docs.select(*dict.fromkeys([*keep, "text"])), model.severity, model.exceptions, keep)
    score = 1 / (1 + F.exp(-(model.bias + model.slope * F.log1p("abuse"))))
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("abuse")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_on_corpus(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labels of the documents that are not held out."""
    return fit(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the held-out fifth marked."""
    docs = read_table(spark, root, "documents")
    model = fit_on_corpus(docs, read_table(spark, root, "labels"))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
