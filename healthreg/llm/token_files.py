"""Token ids of a corpus in binary files of fixed-width ids.

Every id takes as many bits as the largest id of the vocabulary needs. A file
holds whole documents in order::

    magic "TOKBITS1"
    six little-endian uint64: bits per id, ids per block, ids, blocks,
                              documents, documents without a doc_id (they come first)
    int64[documents]       doc_id of every document
    uint64[documents + 1]  first id of every document, and the end
    uint64[blocks + 1]     first byte of every block, and the end
    blocks                 ids packed from the lowest bit up

A block starts on a byte, so any range of ids is read and unpacked with numpy
from the blocks that hold it.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from healthreg.session import ship_package, state_dir
from healthreg.sources.tables import read_table
from healthreg.sources.zipmembers import open_destination

MAGIC = b"TOKBITS1"
HEADER = struct.Struct("<8s6Q")
BLOCK_IDS = 4096
END_ID = 2
# Documents read back at once.
SLICE_ROWS = 256
# Bytes of the texts turned into ids at once; a longer text is taken alone.
SLICE_BYTES = 16 << 20
# Distinct words given to the tokenizer at once.
JOINED_WORDS = 10_000
ASCII_SPACE = np.array([i < 128 and chr(i).isspace() for i in range(256)])
ASCII_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
ASCII_PUNCTUATION = np.array([chr(i) in string.punctuation for i in range(256)])
# Other white space before a space or line break, in UTF-8.
WIDE_SPACE = re.compile(b"(?:" + b"|".join(chr(i).encode() for i in range(128, 0x3001) if chr(i).isspace()) + b")[ \n]")
PLAIN_WORD = "^ [A-Za-z]+$"
SPACED_WORD = r"^[ \n](?s:.*)[^\pZ\pC]$"
# A space in a byte-level vocabulary.
SPACE = "Ġ"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits; the last byte is padded."""
    # 64 ids fill ``bits`` words of 64 bits
    fields = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    fields.ravel()[: len(ids)] = ids
    words = np.zeros((len(fields), bits), "<u8")
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= fields[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= fields[:, i] >> np.uint64(64 - shift)
    return words.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :bits] = fields
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to the documents and ids of one file."""

    def __init__(self, source):
        self.source = source
        magic, self.bits, self.block_ids, self.n_ids, blocks, self.n_docs, self.unnamed = HEADER.unpack(source.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids = np.frombuffer(source.read(8 * self.n_docs), "<i8").astype(np.int64)
        self.starts = np.frombuffer(source.read(8 * (self.n_docs + 1)), "<u8").astype(np.int64)
        self.blocks = np.frombuffer(source.read(8 * (blocks + 1)), "<u8").astype(np.int64)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids ``first`` to ``end`` of the file."""
        if first >= end:
            return np.zeros(0, "<u4")
        a, b = first // self.block_ids, (end - 1) // self.block_ids + 1
        self.source.seek(int(self.blocks[a]))
        data = self.source.read(int(self.blocks[b] - self.blocks[a]))
        count = min(b * self.block_ids, self.n_ids) - a * self.block_ids
        return unpack(data, self.bits, count)[first - a * self.block_ids : end - a * self.block_ids]

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.starts[i]), int(self.starts[i + 1]))


class Writer:
    """Packs ids block by block; the index is known only at the end, so packed
    blocks wait in memory, at two bytes or so an id."""

    def __init__(self, bits: int):
        self.bits, self.starts, self.packed, self.rest = bits, [0], [], np.zeros(0, np.uint32)
        self.doc_ids: list[int] = []
        self.unnamed = 0

    def add(self, doc_ids: list[int | None], documents: list[np.ndarray]) -> None:
        self.unnamed += doc_ids.count(None)
        self.doc_ids += [i or 0 for i in doc_ids]
        for ids in documents:
            self.starts.append(self.starts[-1] + len(ids))
        ids = np.concatenate([self.rest, *documents])
        whole = len(ids) // BLOCK_IDS * BLOCK_IDS
        if whole:
            self.packed.append(pack(ids[:whole], self.bits))
        self.rest = ids[whole:]

    def write(self, out) -> None:
        n, docs = self.starts[-1], len(self.starts) - 1
        blocks = -(-n // BLOCK_IDS)
        first = HEADER.size + 8 * (2 * docs + blocks + 2)
        # BLOCK_IDS is a multiple of eight, so full blocks have whole bytes
        ends = first + np.arange(blocks + 1, dtype=np.uint64) * np.uint64(BLOCK_IDS * self.bits // 8)
        ends[-1] = first + -(-n * self.bits // 8)
        out.write(HEADER.pack(MAGIC, self.bits, BLOCK_IDS, n, blocks, docs, self.unnamed))
        out.write(np.array(self.doc_ids, "<i8").tobytes())
        out.write(np.array(self.starts, "<u8").tobytes())
        out.write(ends.astype("<u8").tobytes())
        for data in self.packed:
            out.write(data)
        out.write(pack(self.rest, self.bits))


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word of them once.

    The tokenizer never joins a character to white space after it, nor a letter to
    punctuation after it. So texts are cut there, a word keeping the white space
    before it, and the ids of a text are those of its words. A text with one of the
    tokenizer's added tokens, such as an end mark, counts as one word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # for words of a space and letters, which need no further splitting
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab()
        # bytes of every id; the vocabulary writes a byte as one character
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts, and how many come before each text and the end."""
        encoded = [text.encode() for text in texts]
        bounds = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        chars = np.frombuffer(data, np.uint8)
        starts = (chars == ord(" ")) | (chars == ord("\n"))
        starts[1:] &= ~ASCII_SPACE[chars[:-1]]
        starts[1:] |= ASCII_LETTER[chars[:-1]] & ASCII_PUNCTUATION[chars[1:]]
        for match in WIDE_SPACE.finditer(data):
            starts[match.end() - 1] = False
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                starts[bounds[i] : bounds[i + 1]] = False
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        offsets = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        return words.dictionary_encode(), np.searchsorted(offsets, bounds)

    def _kinds(self, words: pa.Array) -> np.ndarray:
        """0: a space and letters; 1: other words that can follow one another
        without changing their ids; 2: words to encode one by one."""
        plain, spaced = (pc.match_substring_regex(words, p).to_numpy(zero_copy_only=False) for p in (PLAIN_WORD, SPACED_WORD))
        kinds = np.where(plain, 0, np.where(spaced, 1, 2))
        for token in self.added:
            kinds[pc.match_substring(words, token).to_numpy(zero_copy_only=False)] = 2
        return kinds

    def _word_ids(self, words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one kind, and how many each word has."""
        texts = words.to_pylist()
        if kind < 2:
            text = "".join(texts)
            one = self.tokenizer.encode_batch_fast([text], add_special_tokens=False) if kind else self.model.encode_batch_fast([text.replace(" ", " " + SPACE)])
            ids = np.array(one[0].ids, np.uint32)
            ends, word_ends = np.cumsum(self.sizes[ids]), np.cumsum(pc.binary_length(words).to_numpy())
            last = np.searchsorted(ends, word_ends)
            if ends[-1] == word_ends[-1] and (ends[last] == word_ends).all():
                return ids, np.diff(last, prepend=-1)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        words, bounds = self._words(texts)
        kinds = self._kinds(words.dictionary)
        order = np.argsort(kinds, kind="stable")
        distinct, ends = words.dictionary.take(pa.array(order)), np.cumsum([0, *np.bincount(kinds, minlength=3)])
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for kind, (first, end) in enumerate(pairwise(ends.tolist())):
            for a in range(first, end, JOINED_WORDS):
                found = self._word_ids(distinct[a : min(a + JOINED_WORDS, end)], kind)
                ids.append(found[0])
                counts.append(found[1])
        known = pa.LargeListArray.from_arrays(np.cumsum(np.concatenate(counts)), np.concatenate(ids))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        found = known.take(pa.array(place[words.indices.to_numpy()]))
        values, ends = found.values.to_numpy(), found.offsets.to_numpy()[bounds]
        return [values[a:b] for a, b in pairwise(ends)]


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


FILES = "part int, path string, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, out: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order into files under ``out``.

    ``end_id`` follows every document. NULL and empty texts have only that id;
    NULL ids come first, and rows of one id are ordered by a hash of their text, as
    Spark's driver samples the keys that files are cut by. Returns the
    written list of files, in the order of ``part``. A task writes its file
    under a name of its own and only listed files count, so repeated attempts
    do no harm.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    bits = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    ordered = keyed.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        encoder, writer = TextEncoder(Tokenizer.from_str(definition)), Writer(bits)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
            for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
                rows = batch.slice(a, b - a)
                encoded = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                writer.add(rows.column("doc_id").to_pylist(), [np.concatenate([ids, end]) for ids in encoded])
        if writer.doc_ids:
            filesystem, folder = open_destination(out)
            filesystem.create_dir(folder, recursive=True)
            name = f"{uuid.uuid4().hex}.tokens"
            with filesystem.open_output_stream(f"{folder}/{name}") as stream:
                writer.write(stream)
            row = [TaskContext.get().partitionId(), f"{out}/{name}", len(writer.doc_ids), writer.starts[-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "path", "n_docs", "n_ids"],
            )

    listing = f"{out}/files.parquet"
    ordered.mapInArrow(write, FILES).write.parquet(listing)
    return spark.read.parquet(listing)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of
    its ids as little-endian 32-bit integers."""
    # one row per file, and few ids to a row: a window over all of them is small
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    located = files.withColumn("before", F.coalesce(before, F.lit(0))).repartition(F.col("path"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                filesystem, name = open_destination(path)
                with filesystem.open_input_file(name) as source:
                    file = TokenFile(source)
                    for a in range(0, file.n_docs, SLICE_ROWS):
                        b = min(a + SLICE_ROWS, file.n_docs)
                        at = file.starts[a : b + 1]
                        ids = file.ids(at[0], at[-1])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(file.doc_ids[a:b], mask=np.arange(a, b) < file.unnamed),
                                pa.array(at[:-1] + start),
                                pa.array(np.diff(at)),
                                pa.array([zlib.crc32(ids[x:y].tobytes()) for x, y in pairwise(at - at[0])], pa.int64()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    return located.select("path", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every document's token ids to files and list what they hold.

    The files go to a new folder under ``out``, by default in the session's
    shared checkpoint folder."""
    folder = f"{out or state_dir(spark, 'token_files', root)}/{uuid.uuid4().hex}"
    return read_token_files(write_token_files(read_table(spark, root, "documents"), folder))
