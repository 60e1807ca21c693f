"""Token counts of texts under a unigram vocabulary, without building tokens.

The Viterbi pass carries only the best score and its number of pieces at every
position. Equal scores are settled as the tokenizer does: the piece found
first, which is the longest one ending at the position, stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.llm.batches import map_slices
from healthreg.llm.pieces import Vocabulary, read_model
from healthreg.sources.tables import read_table

# Words whose counts a task remembers; it starts anew when they are reached.
CACHED_WORDS = 500_000


def count_pieces(vocabulary: Vocabulary, word: str) -> int:
    """Number of ids in the best segmentation of one word."""
    best = [0.0] + [None] * len(word)
    count = [0] * (len(word) + 1)
    covered = 0
    for end, (length, score, _) in vocabulary.automaton.iter(word):
        end += 1
        while covered < end - 1:  # characters that no piece ends at
            covered += 1
            _unknown(vocabulary, word, covered, best, count)
        start = end - length
        total = best[start] + score
        if best[end] is None or total > best[end]:
            best[end], count[end] = total, count[start] + 1
        if length == 1:
            covered = end
    while covered < len(word):
        covered += 1
        _unknown(vocabulary, word, covered, best, count)
    return count[-1]


def _unknown(vocabulary: Vocabulary, word: str, end: int, best: list, count: list) -> None:
    total = best[end - 1] + vocabulary.unknown_score
    if best[end] is None or total > best[end]:
        best[end], count[end] = total, count[end - 1] + len(vocabulary.unknown_ids(word[end - 1]))


def with_token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``.

    A NULL text gives NULL, an empty text 0. Rows are independent, so repeated
    rows and ids are counted each. Scores are summed exactly; the tokenizer's
    own 32-bit sums can differ from them on very long texts.
    """
    data = read_model(model)

    def start():
        vocabulary = Vocabulary(data)
        known: dict[str, int] = {}

        def count(text: str) -> int:
            total = 0
            for word in vocabulary.words(text):
                n = known.get(word)
                if n is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    n = known[word] = count_pieces(vocabulary, word)
                total += n
            return total

        def work(batch):
            texts = batch.column("text").to_pylist()
            normalized = vocabulary.normalize([t or "" for t in texts])
            return [[None if t is None else count(n) for t, n in zip(texts, normalized)]]

        return work

    return map_slices(docs.select("doc_id", "text"), "n_tokens long", start)


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token count of every document, for budgets and sampling weights."""
    return with_token_counts(read_table(spark, root, "documents"), model)
