"""The n best segmentations of a text into vocabulary pieces, and back to text.

A forward Viterbi pass finds the best score of every prefix of a word. Those
scores are an exact heuristic for an A* search that runs backwards from the
word's end, so complete paths leave its queue in the order of their scores.

The segments of a text are independent. The second best path of a segment
leaves its best path once, so the forward scores already tell how much it
loses. The n best paths of the whole text differ from the best one only in
the n - 1 segments that lose least, and only those are searched.
"""

from __future__ import annotations

import heapq
import math
from array import array
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from healthreg.llm.batches import map_slices
from healthreg.llm.pieces import Vocabulary, read_model
from healthreg.sources.tables import read_table

# Words whose best path a task remembers; it starts anew when they are reached.
CACHED_WORDS = 500_000


# Best path of a word: its score, its ids, and what the second best path loses
# against it. Python's garbage collector soon leaves out plain tuples of numbers,
# but would visit every remembered object of a class again and again.
Best = tuple[float, tuple[int, ...], float]
SCORE, IDS, LOSS = map(itemgetter, range(3))


def forward(arcs: list[list[tuple[int, float, int]]]) -> list[float]:
    """Best score of every prefix."""
    best = [0.0] * len(arcs)
    for end in range(1, len(arcs)):
        best[end] = max([best[start] + score for start, score, _ in arcs[end]])
    return best


def best_path(vocabulary: Vocabulary, word: str) -> Best:
    """The path that the tokenizer takes: of equal scores the longest piece."""
    size = len(word) + 1
    best, second = [0.0] + [-math.inf] * (size - 1), [-math.inf] * size
    taken: list = [None] * size
    covered = 0
    for last, arc in vocabulary.automaton.iter(word):
        while covered < last:  # characters that no piece of their own covers
            covered += 1
            _take_unknown(covered, vocabulary.unknown_score, best, second, taken)
        end = last + 1
        length, score, _ = arc
        total = best[end - length] + score
        if total > best[end]:
            second[end] = best[end]
            best[end] = total
            taken[end] = arc
        elif total > second[end]:
            second[end] = total
        if length == 1:
            covered = end
    while covered < len(word):
        covered += 1
        _take_unknown(covered, vocabulary.unknown_score, best, second, taken)
    ids: list[int] = []
    loss, end = math.inf, len(word)
    while end:
        length, _, piece = taken[end]
        if best[end] - second[end] < loss:
            loss = best[end] - second[end]
        if piece >= 0:
            ids.append(piece)
        else:
            ids.extend(reversed(vocabulary.unknown_ids(word[end - 1])))
        end -= length
    ids.reverse()
    return best[-1], tuple(ids), loss


def _take_unknown(end: int, score: float, best: list, second: list, taken: list) -> None:
    total = best[end - 1] + score
    if total > best[end]:
        second[end] = best[end]
        best[end] = total
        taken[end] = 1, score, -1
    elif total > second[end]:
        second[end] = total


def n_best_paths(vocabulary: Vocabulary, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best paths of a word as (score, ids), best first."""
    arcs = vocabulary.arcs(word)
    best = forward(arcs)
    # Leaving the best path once gives a path for each arc not taken; whatever
    # loses more than the n - 1 cheapest of these is not searched.
    losses, end = [], len(word)
    while end:
        behind = [best[end] - best[start] - score for start, score, _ in arcs[end]]
        taken = behind.index(min(behind))
        losses += behind[:taken] + behind[taken + 1 :]
        end = arcs[end][taken][0]
    cheapest = heapq.nsmallest(n - 1, losses)
    limit = cheapest[-1] if len(cheapest) == n - 1 and cheapest else math.inf
    # (loss, position, order of arrival, ids from here on as a linked list);
    # of equal losses the path that has come furthest goes first
    arrival = count()
    queue = [(0.0, len(word), next(arrival), None)]
    found = []
    while queue and len(found) < n:
        loss, end, _, link = heapq.heappop(queue)
        if not end:
            ids: list[int] = []
            while link:
                ids.extend(link[0])
                link = link[1]
            found.append((best[-1] - loss, tuple(ids)))
            continue
        for start, score, piece in arcs[end]:
            total = loss + (best[end] - best[start] - score)
            if total <= limit:
                pieces = (piece,) if piece >= 0 else vocabulary.unknown_ids(word[start])
                heapq.heappush(queue, (total, start, next(arrival), (pieces, link)))
    return found


class Encoder:
    """Encodes texts with one vocabulary, remembering the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, Best] = {}
        self.searched: dict[tuple[str, int], list] = {}

    def _best(self, word: str) -> Best:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        path = self.known[word] = best_path(self.vocabulary, word)
        return path

    def _n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        paths = self.searched.get((word, n))
        if paths is None:
            if len(self.searched) >= CACHED_WORDS // 10:
                self.searched.clear()
            paths = self.searched[word, n] = n_best_paths(self.vocabulary, word, n)
        return paths

    def encode(self, normalized: str, n: int = 1) -> list[tuple[float, array]]:
        """The ``n`` best segmentations of a normalised text as (score, ids)."""
        words = self.vocabulary.words(normalized)
        known = self.known.get
        paths = [known(word) or self._best(word) for word in words]
        score = sum(map(SCORE, paths))
        ids = array("i", chain.from_iterable(map(IDS, paths)))
        result = [(score, ids)]
        if n > 1 and words:
            result += self._others(words, paths, score, ids, n)
        return result

    def _others(self, words: list[str], paths: list[Best], score: float, ids: array, n: int) -> list[tuple[float, array]]:
        near = sorted(map(itemgetter(1), heapq.nsmallest(n - 1, zip(map(LOSS, paths), count()))))
        # each combination: (loss, changes), a change being (segment, its other ids)
        combined = [(0.0, ())]
        for k in near:
            options = [(0.0, ())]
            options += [(paths[k][0] - s, ((k, other),)) for s, other in self._n_best(words[k], n) if other != paths[k][1]]
            combined = heapq.nsmallest(n, ((a + b, x + y) for a, x in combined for b, y in options))
        starts, offset, last = {}, 0, 0
        for k in near:
            offset += sum(map(len, map(IDS, paths[last:k])))
            starts[k], last = offset, k
        others = []
        for loss, changes in combined[1:]:
            changed, last = array("i"), 0
            for k, other in changes:
                changed += ids[last : starts[k]]
                changed.extend(other)
                last = starts[k] + len(paths[k][1])
            changed += ids[last:]
            others.append((score - loss, changed))
        return others


ENCODED = (
    "n_pieces int, score double, ids array<int>, "
    "alternatives array<struct<score: double, ids: array<int>>>, restored boolean"
)


def encode_documents(docs: DataFrame, n_best: int = 3, model: str | None = None) -> DataFrame:
    """Encode the ``text`` of every row and decode it again.

    Returns ``doc_id``, the ids and score of the best segmentation, the next
    ``n_best - 1`` segmentations (fewer when a text has fewer), and whether
    decoding the ids restores the text. A NULL text gives NULLs, an empty one
    no ids. Repeated rows are encoded alike.
    """
    data = read_model(model)

    def start():
        vocabulary = Vocabulary(data)
        encoder = Encoder(vocabulary)

        def work(batch):
            texts = batch.column("text").to_pylist()
            encoded = [
                None if text is None else encoder.encode(normalized, n_best)
                for text, normalized in zip(texts, vocabulary.normalize([t or "" for t in texts]))
            ]
            first = [e and e[0] for e in encoded]
            others = [e and e[1:] for e in encoded]
            flat = [o for e in others if e for o in e]
            return [
                [e and len(e[1]) for e in first],
                [e and e[0] for e in first],
                _lists([e and e[1] for e in first]),
                pa.ListArray.from_arrays(
                    _offsets(others),
                    pa.StructArray.from_arrays([pa.array([s for s, _ in flat], pa.float64()), _lists([i for _, i in flat])], ["score", "ids"]),
                ),
                [e and vocabulary.decode(e[1]) == t for e, t in zip(first, texts)],
            ]

        return work

    return map_slices(docs.select("doc_id", "text"), ENCODED, start)


def _offsets(rows: list) -> pa.Array:
    """Where each list starts; a NULL row has a NULL offset."""
    ends = np.cumsum([0, *(len(r or ()) for r in rows)])
    return pa.array(ends, pa.int32(), mask=np.array([*(r is None for r in rows), False]))


def _lists(rows: list) -> pa.ListArray:
    values = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(r, np.int32) for r in rows if r)])
    return pa.ListArray.from_arrays(_offsets(rows), pa.array(values))


def document_pieces(spark: SparkSession, root: str, n_best: int = 3) -> DataFrame:
    """Every document as piece ids, with runner-up segmentations for training
    on varied segmentations."""
    return encode_documents(read_table(spark, root, "documents"), n_best)
