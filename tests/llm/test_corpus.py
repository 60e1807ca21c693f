"""Corpus operators against brute force, exact round trips and odd rows.

All texts, vectors and labels here are made up for the tests.
"""

import datetime as dt
import gc
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from healthreg.llm import (
    decontamination,
    near_duplicates,
    repeated_lines,
    segmentation,
    shards,
    token_counts,
    token_files,
    top_k,
    toxicity,
    url_lists,
)
from healthreg.llm.pieces import Vocabulary, read_model

WORDS = [a + b for a in ("lor", "ips", "dol", "ame", "con", "tem") for b in ("um", "it", "or", "ex", "a")]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


ODD = [(1, None), (2, ""), (3, " \n "), (4, "ümlaut 日本 😀"), (5, "lorum " * 30_000), (6, "x" * 50_000), (7, "a"), (7, "a")]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(300)]
    vectors += [(400, None), (500, [1.0, None] + [0.0] * 4), (600, [float("nan")] * 6), (700, [0.0] * 6)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = {}
    for r in top_k.top_k(df, df.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {i: np.floor(1024 * np.array(v)) for i, v in vectors[:300] + vectors[-1:]}
    for q in (0, 100, 200, 700):
        scores = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in scores]
    assert not got
    assert top_k.top_k(df.limit(0), df.limit(0)).count() == 0


def test_repeated_passages_leave_later_documents(spark):
    passage = "The first line of it.\nThe second line of it.\nThe third line of it.\n"
    long = " ".join(f"word{i}" for i in range(60)) + "\n"
    rows = [(10, "Own start.\n" + passage + long), (11, passage + "Own end."), (12, long + "Another end."), (13, "One.\nTwo.")]
    df = documents(spark, rows + ODD)
    got = by_id(repeated_lines.remove_repeated_lines(df))
    assert got[10].text == rows[0][1] and got[13].text == rows[3][1]
    assert got[11].text == "Own end." and got[12].text == "Another end."
    assert got[1].text is None and got[4].text == ODD[3][1] and got[4].score == "x"
    assert repeated_lines.remove_repeated_lines(df.limit(0)).count() == 0


def test_documents_delivered_again_keep_their_text(spark):
    lines = "".join(f"This is line {i} of it.\n" for i in range(5))
    unnamed = lines.replace("This", "Here")
    rows = [(20, lines), (20, lines), (21, lines + "Own end."), (None, unnamed), (None, unnamed), (22, 2 * lines.replace("This", "There"))]
    got = repeated_lines.remove_repeated_lines(documents(spark, rows)).collect()
    want = [*rows[:2], (21, "Own end."), *rows[3:5], (22, lines.replace("This", "There"))]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(want, key=str)


def test_text_that_repeats_itself_keeps_its_first_occurrence(spark):
    equal, turns = "Just the same line.\n", "One line.\nAnother line.\n"
    rows = [(30, 4 * equal), (31, 3 * turns), (32, 2 * "First.\nSecond.\nThird.\n"), (33, 9 * equal + "End.")]
    got = by_id(repeated_lines.remove_repeated_lines(documents(spark, rows[:3])))
    assert got[30].text == 3 * equal and got[30].n_removed == 1
    assert got[31].text == turns + "One line.\n" and got[32].text == "First.\nSecond.\nThird.\n"
    assert by_id(repeated_lines.remove_repeated_lines(documents(spark, rows[3:])))[33].text == 3 * equal + "End."


def test_passages_within_long_lines_are_found_at_any_offset(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, passages = [], {}
    for i in range(0, 400, 2):
        passages[i + 1] = passage = words(51 + i // 10)
        rows += [(i + k, f"{words(rng.randrange(30))} {passage} {words(rng.randrange(30))}") for k in (0, 1)]
    got = by_id(repeated_lines.remove_repeated_lines(documents(spark, rows)))
    left = {i: len(set(p.split()) & set(got[i].text.split())) / len(p.split()) for i, p in passages.items()}
    assert sum(x == 1 for x in left.values()) <= 0.05 * len(left)
    assert sum(left.values()) <= 0.3 * len(left)
    assert all(got[i].text == t for i, t in rows if i % 2 == 0)
    joined = documents(spark, rows + ODD).select("text", repeated_lines.lines_of("text").alias("lines"))
    assert all("".join(r.lines) == r.text for r in joined.collect() if r.text is not None)


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, rng.choice([3, 40, 80]))) for i in range(100, 130)]
    passage = text(rng, 60)
    for i in range(130, 190):  # copies with a few changed words, and texts that share a passage
        words = (rng.choice(rows[:5])[1] if i % 2 else passage + " " + text(rng, 30)).split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200, rows[1][1].upper()), *ODD]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.group_near_duplicates(documents(spark, rows)))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_segmentations_equal_all_paths():
    vocabulary = Vocabulary(read_model())
    encoder = segmentation.Encoder(vocabulary)
    for t in ("hello there", "aa  bb", "été 😀", "a\nb"):
        [normalized] = vocabulary.normalize([t])

        def paths(end, arcs, word):
            if not end:
                return [(0.0, ())]
            return [
                (s + score, ids + ((piece,) if piece >= 0 else vocabulary.unknown_ids(word[start])))
                for start, score, piece in arcs[end]
                for s, ids in paths(start, arcs, word)
            ]

        scores = sorted((s for s, _ in paths(len(normalized), vocabulary.arcs(normalized), normalized)), reverse=True)
        found = encoder.encode(normalized, 4)
        assert [s for s, _ in found] == scores[:4]
        assert all(vocabulary.decode(ids) == t for _, ids in found)


def test_remembered_paths_are_left_out_of_garbage_collection():
    vocabulary = Vocabulary(read_model())
    encoder = segmentation.Encoder(vocabulary)
    encoder.encode(*vocabulary.normalize(["hello there, été 😀"]))
    gc.collect()
    gc.collect()
    assert encoder.known and not any(map(gc.is_tracked, encoder.known.values()))


def test_piece_counts_and_encoding_agree(spark):
    df = documents(spark, ODD)
    encoded = by_id(segmentation.encode_documents(df))
    counts = by_id(token_counts.with_token_counts(df))
    assert {i: r.n_pieces for i, r in encoded.items()} == {i: r.n_tokens for i, r in counts.items()}
    assert counts[1].n_tokens is None and counts[2].n_tokens == 0
    assert all(r.restored for i, r in encoded.items() if i > 1)


def test_shards_are_the_best_contiguous_cut(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, rng.choice([1, 50, 400]))) for i in range(400)] + [(i, "copied") for i in range(400, 900)] + ODD
    got = shards.deal_to_shards(documents(spark, rows), 7).toPandas()
    assert len(got) == len(rows) and got.groupby("text").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    weight = lambda t: len((t or "").encode()) + 16
    sizes = got.assign(size=got.text.map(weight)).groupby("shard")["size"].sum()
    groups = spark.createDataFrame([(t,) for t in {t for _, t in rows}], "text string").selectExpr("text", "xxhash64(text) k").orderBy("k")
    ordered = list(itertools.accumulate(sum(weight(t) for _, t in rows if t == r.text) for r in groups.collect()))
    assert sizes.max() == shards.least_capacity(ordered, 7)


@pytest.mark.parametrize("place", [0, 150, 299])
def test_a_text_copied_often_leaves_no_other_shard_empty(place):
    rng = random.Random(place)
    sizes = [rng.randrange(50, 150) for _ in range(300)]
    sizes[place] = 15_000
    cuts = shards.even_cuts(sizes, shards.least_capacity(list(itertools.accumulate(sizes)), 40), 40)
    dealt = sorted(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts]))
    assert len(dealt) == 40 and sum(dealt) == sum(sizes)
    assert dealt[0] > 300 and dealt[-2] < 1_200 and dealt[-1] < 16_000


def test_shards_beside_a_text_copied_often_are_filled(spark):
    rng = random.Random(7)
    rows = [(i, text(rng, 40)) for i in range(400)] + [(i, "copied " * 40) for i in range(400, 600)]
    got = shards.deal_to_shards(documents(spark, rows), 20).groupBy("shard").count().collect()
    assert len(got) == 20 and min(r["count"] for r in got) > 5


def test_urls_are_judged_by_the_lists_of_their_time(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    entries = [("a", "bad.example", True, day(5)), ("a", "bad.example", False, day(9)), ("b", "ok.example/x", True, day(1)), (None, "ok.example", True, day(1))]
    urls = [(1, "http://www.Bad.example/p?q", 6), (2, "https://bad.example", 4), (3, "https://bad.example", 9), (4, "//ok.example:80/x/", 2),
            (5, "https://ok.example/y", 2), (6, None, 2), (7, "https://notbad.example", 6)]
    got = url_lists.filter_urls(
        spark.createDataFrame([(i, u, day(d)) for i, u, d in urls], "id int, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, rule string, listed boolean, changed_at timestamp"),
    )
    assert {r.id: r.lists for r in got.collect()} == {1: ["a"], 2: [], 3: [], 4: ["b"], 5: [], 6: [], 7: []}


def test_benchmark_passages_map_to_the_text(spark):
    item = " ".join(f"Q{i}" for i in range(15))
    rows = [(10, "Before: " + item.replace(" ", ", ") + "! After."), (11, "q1 q2 q3"), (12, "Yes, short answer"), *ODD]
    benchmark = spark.createDataFrame([("a", item), ("b", "short ANSWER"), ("c", None), ("d", "?")], "item_id string, text string")
    got = by_id(decontamination.find_benchmark_text(documents(spark, rows), benchmark))
    [p] = got[10].passages
    assert rows[0][1][p.start : p.end] == item.replace(" ", ", ") and got[10].n_hit == 15 and got[10].contaminated
    assert got[12]["items"] == ["b"] and not got[11].contaminated and got[1].n_words == 0


def test_token_files_give_back_all_ids(spark, scratch):
    rng = random.Random(4)
    rows = [(i, text(rng, 30) + "\n\n a  b") for i in range(50, 20, -1)] + ODD + [(None, "no id")]
    rows += [(60, "a <|endoftext|> b"), (61, "a<|endoftext|>b\n<|endoftext|>")]  # made-up texts with an end mark
    files = token_files.write_token_files(documents(spark, rows), f"{scratch}/tokens")
    got = token_files.read_token_files(files).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for r, (i, t) in zip(got, ordered, strict=True):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
        n = len(ids)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, n, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += n


class CountingTokenizer:
    """Passes texts on to a tokenizer and counts their characters."""

    def __init__(self, tokenizer):
        self.tokenizer, self.characters = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.characters += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_repeated_words_are_tokenized_once():
    rng = random.Random(6)
    tokenizer = CountingTokenizer(Tokenizer.from_file(token_files.default_tokenizer()))
    texts = [text(rng, 50) + ".\n\n\tNext,  été " + text(rng, 50) for _ in range(100)]
    got = token_files.TextEncoder(tokenizer).encode(texts)
    assert [ids.tolist() for ids in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert tokenizer.characters < len("".join(texts)) / 10


def test_words_of_odd_texts_give_the_ids_of_the_whole_text():
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    # made-up parts: kinds of white space, contractions, and an end mark, whole and broken
    parts = ["a", "Bc", "é", "1", ".", ",", "-", "'s", "'t", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0",
             "\u2003", "\u200b", "\u3000", "漢", "😀", "<|endoftext|>", "<|end", "oftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5_000)]
    got = token_files.TextEncoder(tokenizer).encode(texts)
    assert [ids.tolist() for ids in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 999).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, 999) == ids).all()


def test_fuzzy_lexicon_equals_edit_distance():
    terms = ["grumble", "snark", "ok"]

    def near(a, b):
        return a == b or any(
            a == b[:i] + c + b[j:] for i in range(len(b) + 1) for j in (i, i + 1) for c in ("", *set(a)) if j <= len(b)
        )

    lexicon = toxicity.FuzzyLexicon(terms)
    for word in ("grumble", "grumbel", "grmble", "gru-mble", "snarks", "snar", "snork", "sork", "ok", "oke", "", "grumblers"):
        want = {t for t in terms if word == t or len(t) >= toxicity.FUZZY_LETTERS and near(word, t)}
        assert {m[0] for m in [lexicon.match(word)] if m} == want, word


def test_abuse_is_told_from_quotation(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        words = text(rng, 40).split()
        for _ in range(3 * bad):
            words.insert(rng.randrange(40), rng.choice(["grumbler", "snarkface"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    model = toxicity.fit_on_corpus(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [(1001, "lorum you grumbller and snarkface"), (1002, 'lorum wrote "grumbler" once'), (1003, text(rng, 50)), *ODD]
    got = by_id(toxicity.score_toxicity(documents(spark, new), model))
    assert got[1001].predicted == 1
    assert all(r.predicted == 0 and 0 <= r.score < 0.5 for i, r in got.items() if i != 1001)
