"""Collocations, ranked search and curve shards against plain versions on texts made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm import collocations, curve_shards, ranked_search


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, min_times, most, longest=5):
    counts = {}
    for lang, text in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            held.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, held in counts.items():
        n = sum(v for g, v in held.items() if len(g) == 1)
        frequent = {g: a for g, a in held.items() if len(g) > 1 and a >= min_times}
        inside = {(g[i:j], a) for g, a in frequent.items() for i in range(len(g)) for j in range(i + 1, len(g) + 1) if j - i < len(g)}
        scored = []
        for g, a in frequent.items():
            if (g, a) not in inside:
                score, _, left, right = min((1000 * a * n // (held[g[:k]] * held[g[k:]]), k, held[g[:k]], held[g[k:]]) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), left, right))
        found += [
            (lang, rank, phrase.decode(), -a, left, right, n, -score)
            for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)
        ]
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "The", "red", "cat", "Ärger", "ärger", "sat", "on", "a", "mat", " ", "x" * 30]
    rows = [
        (rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60))))
        for _ in range(120)
    ]
    fixed = "once upon a time there was one. "
    return rows + [("en", fixed * 9), ("en", fixed.upper()), ("fr", None), (None, ""), ("en", "...,,"), ("und", "red cat " * 20)]


def test_collocations_equal_plain_counts(spark, texts):
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in texts], "text string, lang string, phrase int")
    for min_times, most in ((5, 2000), (2, 7)):
        got = list(map(tuple, collocations.collocations(docs, min_times=min_times, most=most).collect()))
        assert sorted(got) == sorted(plain_collocations(texts, min_times, most)) and got
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_counted_across_batches_and_tasks(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_A_TASK", 300)
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(5)
    batch_size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_size)
    spark.conf.set(batch_size, 7)
    try:
        for longest in (5, 4):
            got = list(map(tuple, collocations.collocations(docs, longest=longest, min_times=5).collect()))
            assert sorted(got) == sorted(plain_collocations(texts, 5, 2000, longest)) and got
    finally:
        spark.conf.set(batch_size, before)


def test_edges_grow_no_faster_than_the_text(spark):
    rng = random.Random(3)
    rows = [("en", " ".join(rng.choices("abcdefghijklmnopqrst", k=100))) for _ in range(100)]

    def edges_of(some):
        """Edges of texts whose words are all frequent, while pairs of words are so only in the larger text."""
        docs = spark.createDataFrame(some, "lang string, text string").coalesce(1)
        usual = collocations.word_counts(docs).where("times >= 20")
        return collocations.edges(docs, collocations.vocabulary(usual), 5).count()

    few, many = edges_of(rows[:20]), edges_of(rows)
    assert 0 < many <= 5 * few


def test_long_texts_are_cut_between_pieces():
    texts = ["a b. c d, e", None, "", "f" * 50, "g h"]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * 5, "text": texts})
    found = [t for _, some in collocations.slices([batch], most=2) for t in some]
    assert found == ["a b.", " c d,", " e", "f" * 50, "g h"]


def plain_search(items, docs, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    known = [(i, Counter(terms(t))) for i, t in docs]
    known = [(i, c, sum(c.values())) for i, c in known if c]
    total, length = len(known), sum(n for _, _, n in known)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    found = []
    for item, some in wanted.items():
        weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(w in c for _, c, _ in known) + 1))) for w in some}
        scores = []
        for i, c, n in known:
            m = 50 + 50 * n * total // length
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in some if c[w]), i is None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return found


def test_search_equals_plain_scores(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.expovariate(0.05))}" for _ in range(4000)] + ["Über", "x-1", "THE"] * 150
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 80)))) for i in range(600)]
    docs += [(700, None), (701, " ... "), (702, "same text w1"), (703, "same text w1"), (703, "same text w1"), (None, "same text w1"), (704, "the the THE")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)]
    items += [(30, None), (31, "unknown"), (32, "same text"), (None, "the"), (33, "w1"), (33, "über w2")]
    frames = spark.createDataFrame(items, "item_id int, text string"), spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int")
    for k in (3, 50):
        got = list(map(tuple, ranked_search.ranked(*frames, k=k).collect()))
        assert sorted(got, key=str) == sorted(plain_search(items, docs, k), key=str)
    assert ranked_search.ranked(frames[0], frames[1].limit(0)).count() == ranked_search.ranked(frames[0].limit(0), frames[1]).count() == 0


def test_search_in_blocks_of_items(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 3}") for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b1") for i in range(9)], "item_id long, text string")
    whole = ranked_search.ranked(items, docs).collect()
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 2)
    assert sorted(ranked_search.ranked(items, docs).collect()) == sorted(whole)


@pytest.mark.parametrize("sides, bits", [(2, 3), (3, 2), (1, 4)])
def test_curve_visits_every_cell_once_in_steps_of_one(sides, bits):
    cells = sorted(itertools.product(range(1 << bits), repeat=sides), key=lambda c: curve_shards.curve_position(c, bits))
    assert [curve_shards.curve_position(c, bits) for c in cells] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(c, d)) == 1 for c, d in zip(cells, cells[1:]))


def test_shards_are_even_runs_that_cover_little(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("abcd"), rng.random(), rng.choice([None, "http://a/1", "http://b/1", "http://c"]), "old") for i in range(3000)]
    rows += [(5000, None, None, None, "old")] * 3 + [(None, "a", float("nan"), "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size double, url string, Shard string")
    placed = curve_shards.sharded(docs, ("lang", "size"), shards=16)
    assert placed.columns == ["doc_id", "lang", "size", "url", "shard", "slot"]
    found = placed.collect()
    assert sorted((r.doc_id, r.lang, r.url) for r in found if r.lang and r.url and r.doc_id) == sorted((r[0], r[1], r[3]) for r in rows if r[1] and r[3] and r[0])
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(found) == len(rows)

    ranges = curve_shards.shard_ranges(placed.where("doc_id < 3000"), ("lang", "size")).collect()
    opened = [r for r in ranges if r.lowest_lang <= "b" <= r.highest_lang and r.lowest_size <= 0.2]
    assert len(opened) <= 6
    assert curve_shards.sharded(docs.limit(0), ("lang", "url"), shards=4).count() == 0
