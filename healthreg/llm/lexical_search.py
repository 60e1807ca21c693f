"""Ranked search of documents for whole benchmark items.

A document scores by how often it holds the item's terms, how rare these are and
how long it is. Documents are reduced to the terms of the items, and each batch
of them becomes an FP-tree: terms are ordered by frequency, so that documents
share the paths of their frequent terms. Every node knows the highest count of
each term below it and the least length measure, and so a bound for all
documents below it. Each item walks the tree depth first, the highest bound first,
and leaves out what cannot reach its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from healthreg.llm.batches import map_slices
from healthreg.llm.decontamination import TO_WORDS
from healthreg.session import checkpoint_root
from healthreg.sources.tables import read_table

BEST = 10
# Share of the length measure that depends on a document's length, in percent.
LENGTH_SHARE = 75

# Documents in a leaf, unless more have the same terms.
LEAF_DOCUMENTS = 32
# Term counts of the documents in one tree.
TREE_TERMS = 1_000_000
# Bytes of item text searched for in one pass over the documents.
BLOCK_BYTES = 4 * 2**20


def terms_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(TO_WORDS).split()


def restricted_vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and those of
    ``vocabulary`` that it holds, by their place there, with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        place = {term: i for i, term in enumerate(shared.value)}.get

        def work(batch):
            lengths, vectors = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                terms = terms_of(text or b"")
                counts = Counter(map(place, terms))
                counts.pop(None, None)
                lengths.append(len(terms))
                vectors.append(counts)
            return [lengths, [list(v) for v in vectors], [list(v.values()) for v in vectors]]

        return work

    return map_slices(docs.select("doc_id", "text"), "n long, terms array<int>, counts array<long>", start)


def contribution(weight: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What terms add to a score, by weight, count and the length measure."""
    return weight * (1_000_000_000 * count // (1000 * count + 8 * length))


class DocumentTree:
    """FP-tree of documents.

    Rows are the nodes from the root down, then the documents; the children of a
    node are neighbours. A row's terms and what each may add to a score lie
    between ``starts[row]`` and ``starts[row + 1]``.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        """``terms`` are numbered from the most frequent one on; document i has
        ``sizes[i]`` of them, at least one."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        terms, counts = (a[np.lexsort((terms, owner))] for a in (terms, counts))
        ends = np.cumsum(sizes)
        packed = terms.astype(">u4").tobytes()
        paths = [packed[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_path = np.argsort(place[owner], kind="stable")
        terms, counts = terms[by_path], counts[by_path]
        self.ids, lengths, sizes = ids[order], lengths[order], sizes[order]
        starts = np.concatenate([[0], np.cumsum(sizes)])

        nodes = [(0, len(sizes))]
        self.children: list[tuple[int, int] | None] = []
        for first, end in nodes:  # grows while it is read
            parts = self._branches(first, end, starts, terms) if end - first > LEAF_DOCUMENTS else []
            self.children.append((len(nodes), len(nodes) + len(parts)) if len(parts) > 1 else None)
            nodes += parts if len(parts) > 1 else []
        self.nodes = len(nodes)

        highest = np.zeros(len(weights), np.int64)
        rows: list[tuple[np.ndarray, np.ndarray]] = [(terms[:0], counts[:0])] * len(nodes)
        least = np.zeros(len(nodes), np.int64)
        for node in range(len(nodes) - 1, -1, -1):
            if self.children[node]:
                for child in range(*self.children[node]):
                    held, most = rows[child]
                    highest[held] = np.maximum(highest[held], most)
            else:
                first, end = nodes[node]
                self.children[node] = first + self.nodes, end + self.nodes
                np.maximum.at(highest, terms[starts[first] : starts[end]], counts[starts[first] : starts[end]])
            held = np.flatnonzero(highest)
            rows[node] = held, highest[held]
            least[node] = lengths[slice(*nodes[node])].min()
            highest[held] = 0
        self.starts = np.cumsum(np.concatenate([[0], [len(held) for held, _ in rows], sizes]))
        self.terms = np.concatenate([*(held for held, _ in rows), terms])
        counts = np.concatenate([*(most for _, most in rows), counts])
        measure = np.repeat(np.concatenate([least, lengths]), np.diff(self.starts))
        self.adds = contribution(weights[self.terms], counts, measure)

    @staticmethod
    def _branches(first: int, end: int, starts: np.ndarray, terms: np.ndarray) -> list[tuple[int, int]]:
        """The documents from ``first`` to ``end`` parted by the first term in
        which their paths differ; small neighbours stay together."""
        a, b = (terms[starts[i] : starts[i + 1]] for i in (first, end - 1))
        shared = min(len(a), len(b))
        unequal = np.flatnonzero(a[:shared] != b[:shared])
        depth = int(unequal[0]) if len(unequal) else shared
        at = starts[first:end] + depth
        following = np.where(at < starts[first + 1 : end + 1], terms[np.minimum(at, len(terms) - 1)], -1)
        borders = [*(np.flatnonzero(np.diff(following)) + 1 + first).tolist(), end]
        parts, start, last = [], first, first
        for border in borders:
            if border - start > LEAF_DOCUMENTS and last > start:
                parts.append((start, last))
                start = last
            last = border
        return [*parts, (start, end)]

    def search(self, item: np.ndarray, best: list[tuple[int, bool, int]], k: int) -> None:
        """Bring ``best``, a heap of the ``k`` best (score, whether it has an id,
        negative id), up to date. ``item`` counts the item's terms."""
        open_ = [(1, 0)]
        while open_:
            bound, node = open_.pop()
            if len(best) == k and bound < best[0][0]:
                continue
            first, end = self.children[node]
            at = self.starts[first : end + 1]
            part = slice(at[0], at[-1])
            scores = np.add.reduceat(self.adds[part] * item[self.terms[part]], at[:-1] - at[0])
            if len(best) < k:
                reached = np.flatnonzero(scores > 0)
            else:
                reached = np.flatnonzero(scores >= best[0][0])
            if first < self.nodes:
                reached = reached[np.argsort(scores[reached])]
                open_ += zip(scores[reached].tolist(), (first + reached).tolist())
                continue
            for score, doc_id in zip(scores[reached].tolist(), self.ids[first - self.nodes + reached].tolist()):
                entry = (score, doc_id is not None, -(doc_id or 0))
                if len(best) < k:
                    heappush(best, entry)
                else:
                    heappushpop(best, entry)


def _search_block(docs: DataFrame, items: dict, id_type, k: int) -> DataFrame:
    """The best documents of every partition for ``items``, terms by id."""
    vocabulary = sorted({term for terms in items.values() for term in terms})
    vectors = restricted_vectors(docs, vocabulary).where("n > 0").checkpoint()
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    frequency = np.array([held.get(i, 0) for i in range(len(vocabulary))], np.int64)
    by_frequency = np.argsort(-frequency, kind="stable")
    number = np.empty(len(vocabulary), np.int64)
    number[by_frequency] = np.arange(len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in frequency[by_frequency].tolist()], np.int64)
    place = dict(zip(vocabulary, number.tolist()))
    wanted = [(item, Counter(place[t] for t in terms)) for item, terms in items.items()]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, number, weights))
    struct = StructType().add("item_id", id_type).add("doc_id", docs.schema["doc_id"].dataType).add("score", "long")
    arrow = to_arrow_schema(struct)

    def trees(batch: pa.RecordBatch) -> Iterator[DocumentTree]:
        ids = np.array(batch.column("doc_id").to_pylist(), object)
        lengths = batch.column("n").to_numpy()
        measures = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // n_terms
        sizes = batch.column("terms").value_lengths().to_numpy()
        terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        first = 0
        while first < len(ids):
            end = max(first + 1, int(np.searchsorted(ends, ends[first] + TREE_TERMS, "right")) - 1)
            part = slice(ends[first], ends[end])
            yield DocumentTree(
                ids[first:end], measures[first:end], sizes[first:end], shared.value[1][terms[part]], counts[part], shared.value[2]
            )
            first = end

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, number, _ = shared.value
        best: list[list[tuple[int, bool, int]]] = [[] for _ in wanted]
        item = np.zeros(len(number), np.int64)
        for batch in batches:
            for tree in trees(batch):
                for (_, terms), found in zip(wanted, best):
                    held = list(terms)
                    item[held] = list(terms.values())
                    tree.search(item, found, k)
                    item[held] = 0
        rows = [(i, -negative if named else None, score) for (i, _), found in zip(wanted, best) for score, named, negative in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, arrow)], schema=arrow)

    return vectors.where(F.size("terms") > 0).mapInArrow(search, struct)


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item,
    fewer if fewer hold any of its terms. Equal scores go by ``doc_id``.

    Items without an id, text or terms find nothing. An item that comes with
    several texts has the terms of them all; repeated rows count once. Every row
    of ``docs`` is a document; NULL texts have no terms. Many items are searched
    in blocks of bounded size, each in one pass over the documents.
    """
    checkpoint_root(docs.sparkSession)
    texts = items.select("item_id", "text").dropna().distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        chosen: dict = {}
        for item, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            chosen.setdefault(item, []).extend(terms_of(text.encode("utf-8")))
        part = _search_block(docs, {item: terms for item, terms in chosen.items() if terms}, items.schema["item_id"].dataType, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
