"""The piece vocabulary of a unigram tokenizer and its lattice.

A ``.model`` file gives pieces with scores. A text is segmented into the
pieces whose scores sum highest. Pieces hold a word boundary mark only at
their start, so the segments of :meth:`Vocabulary.words` are independent and
the best segmentation of a text is the best one of each of its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import ahocorasick
import sentencepiece

MARK = "▁"
MARKED = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Subtracted from the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = 10.0


def read_model(path: str | None = None) -> bytes:
    """A tokenizer's ``.model`` file; by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Vocabulary:
    """Pieces, scores and an Aho-Corasick automaton that finds all pieces
    occurring in a word in one pass."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton = ahocorasick.Automaton()
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        scores = []
        self.crossing = self.line_breaks = False
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            self.bytes_of.append(piece.encode("utf-8"))
            if sp.is_byte(i):
                byte = int(piece[3:5], 16)
                self.byte_ids[byte] = i
                self.bytes_of[i] = bytes((byte,))
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                score = sp.get_score(i)
                scores.append(score)
                self.automaton.add_word(piece, (len(piece), score, i))
                self.crossing |= re.search(f"[^{MARK}]{MARK}", piece) is not None
                self.line_breaks |= "\n" in piece[1:] or piece.startswith("\n") and len(piece) > 1
        if not scores:
            raise ValueError("the model has no pieces")
        self.automaton.make_automaton()
        self.unknown_score = min(scores) - UNKNOWN_PENALTY
        self.unknown_id = sp.unk_id()
        self.marks_start = sp.normalize("a").startswith(MARK)

    def normalize(self, texts: list[str]) -> list[str]:
        """Texts as the tokenizer sees them: normalised, with marks for spaces."""
        return self.processor.normalize(texts)

    def words(self, normalized: str) -> list[str]:
        """The independent segments of a normalised text, in order: words with
        the marks before them, and line breaks. A vocabulary with pieces that
        reach across words has only the whole text."""
        if self.crossing:
            return [normalized] if normalized else []
        segments: list[str] = []
        for i, line in enumerate([normalized] if self.line_breaks else normalized.split("\n")):
            if i:
                segments.append("\n")
            if MARK + MARK in line:
                segments += MARKED.findall(line)
            else:
                first, *marked = line.split(MARK)
                if first:
                    segments.append(first)
                segments += [MARK + word for word in marked]
        return segments

    def unknown_ids(self, char: str) -> tuple[int, ...]:
        """Ids of a character that no piece covers: its bytes, or the unknown id."""
        if self.byte_ids:
            return tuple(self.byte_ids[b] for b in char.encode("utf-8"))
        return (self.unknown_id,)

    def arcs(self, word: str) -> list[list[tuple[int, float, int]]]:
        """For each end position the pieces ending there as (start, score, id).

        Longer pieces come first. A character that no single piece covers gets
        an arc of its own with id -1.
        """
        ends: list[list[tuple[int, float, int]]] = [[] for _ in range(len(word) + 1)]
        for end, (length, score, piece) in self.automaton.iter(word):
            ends[end + 1].append((end + 1 - length, score, piece))
        for end in range(1, len(word) + 1):
            if not ends[end] or ends[end][-1][0] != end - 1:
                ends[end].append((end - 1, self.unknown_score, -1))
        return ends

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids, without the mark added at its start."""
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        text = data.decode("utf-8", errors="replace").replace(MARK, " ")
        return text[1:] if self.marks_start else text
