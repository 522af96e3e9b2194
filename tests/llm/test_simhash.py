"""Near duplicates against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from faultlens.llm import simhash


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows):
    """{row index: smallest id reachable over links of at most 3 bits}"""
    prints = [slow_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(rows[i][0], f"{prints[i]:016x}", ids[group[i]]) for i in range(len(rows))]


def as_set(rows):
    return sorted(map(tuple, rows), key=str)


TEXTS = [
    None, "", " \t\n", "one", "One TWO", "one two", "one two three", "a b c d e", "a b c d e",
    "É é ß " * 40, "x " * 30_000, "é\x1fb\x85c d\xa0e f g",
]


def test_groups_match_brute_force(spark):
    words = [f"w{i}" for i in range(300)]
    rng = random.Random(1)
    rows = list(enumerate(TEXTS))
    for base in range(20):
        text = rng.choices(words, k=120)
        for copy in range(rng.randint(1, 6)):
            changed = list(text)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            rows.append((1000 - len(rows), " ".join(changed)))
    rows += [rows[-1], (None, "one two three"), (None, "no other text is like this one")]
    table = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, fingerprint string")
    assert as_set(simhash.near_duplicates(table).collect()) == as_set(slow_components(rows))
    kept = [r.doc_id for r in simhash.keep_one_per_group(table).collect()]
    groups = {c for _, _, c in slow_components(rows) if c is not None}
    assert sorted(i for i in kept if i is not None) == sorted(groups)
    assert kept.count(None) == 1  # the other one is a copy of a text with an id


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(table).collect() == []
    assert simhash.keep_one_per_group(table).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_links_match_pairwise_distances(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (500, 3), dtype=np.uint64), axis=1)
    prints = centres[rng.integers(0, 12, 500)] ^ flips
    label = simhash.link_forest(prints, np.zeros(500, np.int64), radius)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    expected = np.arange(500)
    while (step := np.where(near, expected[None, :], 500).min(axis=1)).tolist() != expected.tolist():
        expected = step
    assert label.tolist() == expected.tolist()


def test_large_bucket_is_compared_in_slices(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 64)
    base = 0x0123456789ABCDEF
    prints = sorted({base ^ (1 << a) ^ (1 << b) for a in range(0, 40) for b in range(0, 40)} | {base ^ (2**50 - 2**44)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.near_links(table).collect()
    group = {p: p for p in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 6 and a > b
        group[root(a)] = root(b)
    assert len({root(p) for p in prints}) == 2


def test_unrelated_texts_with_one_id_both_keep_a_document(spark):
    one, other = "the quick brown fox jumps over the lazy dog", "pack my box with five dozen liquor jugs today"
    rows = [(1, one), (1, other), (1, one), (1, one.upper()), (2, one), (3, other), (None, other)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == sorted([("1", one), ("1", other)])
