"""The mix reaches its targets, takes whole spans in order and fills its slots evenly."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from faultlens.llm import jobs, mixing

SCHEMA = "doc_id long, source string, text string, size int, row int"


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight; give what capped sources leave to the others until no target is too high."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weight.items() if s not in capped)
        targets = {s: most * sizes[s] if s in capped else left * weight[s] / open_weight for s in names}
        above = {s for s in names if targets[s] > most * sizes[s]}
        if not above:
            return targets
        capped |= above


def check_mix(documents, block_words):
    mixed = mixing.mix(documents, block_words=block_words).collect()
    texts = documents.select("doc_id", "source", "text").collect()
    count = lambda text: len((text or "").encode().split())
    assert sorted((str(m.doc_id), str(m.source), m.size) for m in mixed) == sorted(
        (str(t.doc_id), str(t.source), count(t.text)) for t in texts
    )
    sizes = defaultdict(int)
    for t in texts:
        sizes[t.source] += count(t.text)
    targets = expected_targets(sizes)
    taken, slots = defaultdict(int), defaultdict(lambda: defaultdict(list))
    for m in mixed:
        assert m.source_size == sizes[m.source] and m.target == pytest.approx(targets[m.source])
        assert m.taken == sum(p.words for p in m.pieces) <= 3 * m.size
        taken[m.source] += m.taken
        for p in m.pieces:
            assert 0 <= p.start < p.start + p.words <= m.size
            slots[p.slot][m.source].append((p.offset, p.words))
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    for sources in slots.values():
        for pieces in sources.values():  # a source's pieces adjoin within its block
            at = 0
            for offset, words in sorted(pieces):
                assert offset == at
                at += words
            assert at <= 4 * block_words
    return mixed, slots, targets


def test_all_documents(spark, tiny):
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    mixed, slots, targets = check_mix(documents, 100)
    # Any stretch of slots holds every source nearly in proportion.
    total = sum(targets.values())
    for first in range(0, len(slots) - 64, 64):
        words = defaultdict(int)
        for slot in range(first, first + 64):
            for source, pieces in slots[slot].items():
                words[source] += sum(w for _, w in pieces)
        assert all(abs(words[s] / 6400 - t / total) < 0.08 for s, t in targets.items())
    again = mixing.mix(documents.repartition(7), block_words=100).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mixed))


def test_odd_sources(spark):
    rows = [(i, "big", "w " * (i % 40), 0, 0) for i in range(300)]
    rows += [(1000, "tiny", "one", 1, 1), (1001, None, "a　b c\x0bd\x1c", 1, 1), (1002, None, None, 1, 1), (1003, "", "", 1, 1)]
    rows += [(None, "a", "x y z", 1, 1), (None, "a", "x y z", 1, 1), (7, "long", "v " * 30_000, 1, 1)]
    check_mix(spark.createDataFrame(rows, SCHEMA).repartition(5), 500)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty).collect() == []
    wordless = mixing.mix(spark.createDataFrame([(1, "a", None, 1, 1), (2, None, " ", 1, 1)], SCHEMA)).collect()
    assert [(m.size, m.target, m.taken, m.pieces) for m in wordless] == [(0, 0.0, 0, [])] * 2


def test_job(spark, tiny):
    rows = jobs.source_mix(spark, tiny).collect()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), abs=20)
