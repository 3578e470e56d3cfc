"""SimHash components against all pairs, and component search on chains."""

import re

import numpy as np
import xxhash

from starmart.llm import simhash
from starmart.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for base in range(12):
        words = [f"w{n}" for n in rng.integers(0, 400, 150)]
        for _ in range(8):  # copies with a word or two changed
            copy = list(words)
            for at in rng.integers(0, 150, rng.integers(0, 3)):
                copy[at] = "Changed"
            rows.append((len(rows), " ".join(copy), "f"))
    rows += [(900, None, "f"), (901, "  \n", "f"), (902, "one two", "f"), (902, "one two", "f"), (903, "ONE\ttwo", "f"), (None, "lonely", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group)]
    got = list(map(tuple, simhash.near_duplicates(docs).collect()))
    assert sorted(got, key=str) == sorted(expected, key=str)

    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    chosen = sorted(((r.doc_id is None, r.doc_id or 0), simhash.fingerprint(r.text or "")) for r in kept.collect())
    groups = {}
    for (i, _, _), p, g in zip(rows, prints, group):
        groups.setdefault(g, []).append((i is None, i or 0))
    assert [i for i, _ in chosen] == sorted(min(some) for some in groups.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_stay_and_copies_without_an_id_go(spark):
    rows = [(1, "a b c d"), (1, "quite another text"), (None, "no id here"), (None, "no id here"), (None, "a b c d"), (1, "a b c d")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d"), (1, "quite another text"), (None, "no id here")]


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 3)
    base = 0x0123456789ABCDEF
    prints = sorted({base ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)})
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert sorted(map(tuple, found)) == [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]


def test_segments_one_bit_apart_share_a_codeword():
    filed = list(map(set, simhash.segment_codewords()))
    for segment in np.random.default_rng(0).integers(0, 1 << 16, 3000).tolist():
        assert all(filed[segment] & filed[segment ^ 1 << bit] for bit in range(16))


def test_long_chain_and_odd_links(spark):
    links = [(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
