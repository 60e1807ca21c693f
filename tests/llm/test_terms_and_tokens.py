"""Byte pairs, lexical search and source audit against brute force.

All texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken

from healthreg.llm import byte_pairs, lexical_search, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = [a + b for a in ("Kar", "lim", "ö", "nes") for b in ("ta", "o", "RI", "mek", "u", "日")]
ODD_TEXTS = [None, "", " \n ", "ümlaut 日本 😀 İ", "karta " * 20_000, "x" * 30_000, "1 2 3", "karta", "karta"]


def words(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def ranks():
    with open(byte_pairs.default_ranks(), "rb") as f:
        return byte_pairs.Ranks(f.read())


def test_byte_pairs_equal_the_tokenizer_library(spark, ranks):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "it's  two   spaces\r\n\n", "<|endoftext|>", "the" * 300, "ab" * 127, "ab" * 128, "\x00\x1f\x85"]
    texts += ["".join(rng.choice("ab ein'st1ñ\n日") for _ in range(rng.randrange(60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks.rank, special_tokens={})
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded).decode() == text
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0))).count() == 0


def test_long_pieces_merge_like_short_ones(ranks):
    rng = random.Random(2)
    for n in range(2, 60):
        piece = "".join(rng.choice("aeinrst") for _ in range(n)).encode()
        assert ranks.merge([piece], 64)[0] == ranks.merge_long(piece)


def brute_force_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    size = sum(c.total() for _, c in held)
    result = []
    for item, text in items.items():
        wanted, scores = Counter(term.findall(text.translate(LOWER))), []
        weight = {w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(w in c for _, c in held) + 1))) for w in wanted}
        for doc_id, c in held:
            m = 25 + 75 * c.total() * len(held) // size
            score = sum(r * weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, r in wanted.items())
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(result)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2_000)  # several blocks of items
    rng = random.Random(3)
    rows = [(i, words(rng, rng.choice([1, 5, 30, 200]))) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 980)] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = {i: words(rng, 12) + rng.choice(["", " unheard", " x1 1"]) for i in range(40)} | {50: "unheard of", 51: "karta"}
    given = [*items.items(), (0, items[0]), (60, None), (None, "karta"), (61, "?!")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    bench = spark.createDataFrame(given, "item_id int, text string")
    got = lexical_search.search_documents(docs, bench, 7)
    assert sorted(tuple(r) for r in got.collect()) == brute_force_search(rows, items, 7)
    assert lexical_search.search_documents(docs.limit(0), bench).count() == 0
    assert lexical_search.search_documents(docs, bench.limit(0)).count() == 0


def brute_force_audit(rows, least, marking):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = term.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    result = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        of = {s: [c[t] for t in kept] for (g, s), c in counts.items() if g == lang}
        total = [sum(c) for c in zip(*of.values())]
        share = lambda c: [1 + 10**9 * (n + 5) // (sum(c) + 5 * len(kept)) for n in c]
        for s, c in of.items():
            pairs = [(-sum(abs(a - b) for a, b in zip(share(c), share(d))), o) for o, d in of.items() if o != s]
            terms = [(q - p, t) for t, n, p, q in zip(kept, c, share(c), share(total)) if n and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:marking])):
                result += [(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("shares", [4_000_000, 50])
def test_source_audit_equals_brute_force(spark, monkeypatch, shares):
    monkeypatch.setattr(source_divergence, "BLOCK_SHARES", shares)  # one or many blocks of terms
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        source = rng.choice(["a", "a", "a", "b", "é", None])
        favourites = [w for w in WORDS if (ord(w[-1]) + len(source or "")) % 3] + ["Own" + (source or "")]
        rows.append((rng.choice(["en", "xx", None]), source, " ".join(rng.choices(favourites, k=rng.randrange(20)))))
    rows += [("en", "a", t) for t in ODD_TEXTS] + [("few", "a", "rare words"), ("few", "b", None), ("one", "a", "alone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, count int").repartition(5)
    got = source_divergence.audit_sources(docs, 12, 5)
    assert sorted(tuple(r) for r in got.collect()) == brute_force_audit(rows, 12, 5)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
