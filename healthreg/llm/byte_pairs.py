"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each piece is encoded on its own: a piece of
the vocabulary is one token; otherwise its bytes are merged pair by pair, the
pair of the lowest rank first and the leftmost among equals. A segment tree over
the byte positions holds that pair at its root, and a merge changes only the
leaves of its live neighbours, so that pieces of any length take n log n steps.
The trees of many short pieces are stored side by side and take their steps
together.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthreg.llm.batches import map_slices
from healthreg.sources.tables import read_table

# The split pattern that the vocabularies are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A task remembers the ids of pieces and starts anew when they take about so
# many bytes; a piece takes PIECE_BYTES besides its text.
KEPT_BYTES, PIECE_BYTES = 100_000_000, 200

# Pieces with more bytes are rare, and each has a tree of its own.
LONG_PIECE = 254

# In the place of a token where a piece has none.
NOTHING = 2**31 - 1
# Leaf of a position that starts no pair of the vocabulary; others hold the
# pair's rank above the position's 32 bits.
NO_PAIR = 2**63 - 1


class Ranks:
    """A vocabulary of tokens by rank, from the lines of a rank file."""

    def __init__(self, data: bytes):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        rank = self.rank.get
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (a << 32 | b, whole)
            for token, whole in self.rank.items()
            for i in range(1, len(token))
            if (a := rank(token[:i])) is not None and (b := rank(token[i:])) is not None
        ]
        # sorted pairs of tokens that make up a token, and its rank
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).T.copy()
        tokens = [b""] * (max(self.rank.values()) + 1)
        for token, whole in self.rank.items():
            tokens[whole] = token
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def leaves(self, first: np.ndarray, second: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Leaves of the pairs that tokens ``first`` and ``second`` form."""
        pair = first << 32 | second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at] << 32 | position, NO_PAIR)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of every piece as 32-bit integers. ``width`` is a power of
        two above the length of each piece plus one."""
        n = len(pieces)
        sizes = np.array([len(p) for p in pieces])
        padded = np.frombuffer(b"".join([b"\0" + p.ljust(width - 1, b"\0") for p in pieces]), np.uint8).reshape(n, width)
        position = np.arange(width)
        live = (position > 0) & (position <= sizes[:, None])
        tokens = np.where(live, self.of_byte[padded], NOTHING)
        after, before = np.tile(position + 1, (n, 1)), np.tile(position - 1, (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:-1] = self.leaves(tokens[:, :-1], tokens[:, 1:], position[:-1])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        row = np.arange(n)
        while len(row := row[tree[row, 1] < NO_PAIR]):
            least = tree[row, 1]
            left = least & 0xFFFFFFFF
            right = after[row, left]
            end, start = after[row, right], before[row, left]
            tokens[row, left] = whole = least >> 32
            live[row, right] = False
            after[row, left], before[row, end] = end, left
            rows, node = np.tile(row, 3), np.concatenate([start, left, right]) + width
            tree[rows, node] = np.concatenate(
                [self.leaves(tokens[row, start], whole, start), self.leaves(whole, tokens[row, end], left), np.full(len(row), NO_PAIR)]
            )
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        found = tokens[live].astype(np.uint32).tobytes()
        return [found[a:b] for a, b in pairwise((4 * np.cumsum([0, *live.sum(axis=1)])).tolist())]

    def merge_long(self, data: bytes) -> bytes:
        """Token ids of one piece of any length."""
        n, rank = len(data), self.rank.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        tree = [NO_PAIR] * 2 * n

        def put(position: int, pair: bytes) -> None:
            whole = rank(pair)
            tree[position + n] = NO_PAIR if whole is None else whole << 32 | position

        def lift(position: int) -> None:
            node = (position + n) >> 1
            while node:
                a, b = tree[2 * node], tree[2 * node + 1]
                tree[node] = a if a < b else b
                node >>= 1

        for i in range(n - 1):
            put(i, data[i : i + 2])
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NO_PAIR:
            left = tree[1] & 0xFFFFFFFF
            right = after[left]
            end = after[left] = after[right]
            tree[left + n] = tree[right + n] = NO_PAIR
            if end < n:
                before[end] = left
                put(left, data[left : after[end]])
            lift(left)
            lift(right)
            if left:
                put(before[left], data[before[left] : end])
                lift(before[left])
        ids, start = [], 0
        while start < n:
            ids.append(self.rank[data[start : after[start]]])
            start = after[start]
        return np.array(ids, np.uint32).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of every list of ids."""
        flat = ids.flatten().to_numpy()
        lengths = self.lengths[flat]
        ends = np.cumsum(np.concatenate([[0], lengths]))
        data = self.text[np.repeat(self.starts[flat] - ends[:-1], lengths) + np.arange(ends[-1])]
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        offsets = ends[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class TextEncoder:
    """Encodes texts piece by piece; each new piece is merged once."""

    def __init__(self, ranks: Ranks):
        self.ranks, self.split = ranks, regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def _learn(self, pieces: set[str]) -> None:
        size = sum(map(len, pieces)) + PIECE_BYTES * len(pieces)
        if self.kept + size > KEPT_BYTES:
            self.known.clear()
            self.kept = 0
        by_width = defaultdict(list)
        for piece in pieces - self.known.keys():
            data = piece.encode("utf-8")
            whole = self.ranks.rank.get(data)
            if whole is None and len(data) > LONG_PIECE:
                self.known[piece] = self.ranks.merge_long(data)
            elif whole is None:
                by_width[1 << (len(data) + 1).bit_length()].append((piece, data))
            else:
                self.known[piece] = whole.to_bytes(4, "little")
            self.kept += PIECE_BYTES + len(piece)
        for width, new in by_width.items():
            names, data = zip(*new)
            self.known.update(zip(names, self.ranks.merge(data, width)))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of every text."""
        split = [self.split(text or "") for text in texts]
        self._learn(set(chain.from_iterable(split)))
        known = self.known.__getitem__
        found = [b"".join(map(known, pieces)) for pieces in split]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), np.int32))


def default_ranks() -> str:
    """``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _shared_ranks(df: DataFrame, path: str | None):
    with open(path or default_ranks(), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(Ranks(f.read()))


def encode_texts(docs: DataFrame, ranks: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to the columns ``keep`` (all by
    default). ``ranks`` is the path of the rank file. NULL and empty texts have
    no ids; special tokens are ordinary text; a column called ``ids`` is replaced."""
    shared = _shared_ranks(docs, ranks)

    def start():
        encoder = TextEncoder(shared.value)
        return lambda batch: [encoder.encode(batch.column("text").to_pylist())]

    keep = list(docs.columns if keep is None else keep)
    return map_slices(docs.select(*dict.fromkeys([*keep, "text"])), "ids array<int>", start, keep)


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for. They are text in UTF-8
    if ``ids`` are all ids of a text. NULL ids stand for no bytes."""
    shared = _shared_ranks(encoded, ranks)

    def start():
        return lambda batch: [shared.value.decode(batch.column("ids"))]

    return map_slices(encoded, "decoded binary", start, encoded.columns)


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of
    what they decode to."""
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), keep=["doc_id"]))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
