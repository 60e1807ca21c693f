"""Name keys for matching people and places spelled in different ways."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_folding_table() -> tuple[str, str]:
    """Pairs (precomposed letter, base letter) for the Latin blocks.

    Built by rule: every code point of Latin-1 Supplement, Latin Extended-A/B
    and Latin Extended Additional whose canonical decomposition is one base
    character plus combining marks maps to that base character.
    """
    src, dst = [], []
    for lo, hi in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _accent_folding_table()


def name_key(c: str | Column) -> Column:
    """Match form of a name: accents removed, upper case, outer white space
    removed and inner runs of white space collapsed to one space.

    Precomposed letters are folded with a translation table; combining marks
    left over (text that arrives already decomposed) are removed by regex.
    Both run in the JVM.
    """
    c = F.col(c) if isinstance(c, str) else c
    folded = F.regexp_replace(F.translate(c, _FOLD_SRC, _FOLD_DST), r"\p{M}+", "")
    upper = F.upper(folded)
    return F.regexp_replace(F.regexp_replace(upper, r"^\s+|\s+$", ""), r"\s+", " ")
