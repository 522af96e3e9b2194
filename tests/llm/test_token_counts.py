"""Automaton counts against cutting off the longest piece again and again."""

from __future__ import annotations

import os
import random

from faultlens.llm import token_counts


def slow_count(pieces, word):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_random_vocabularies():
    rng = random.Random(4)
    for _ in range(300):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 12))}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(40):
            word = bytes(rng.choices(b"abc", k=rng.randint(0, 12)))
            assert counter.count(word) == slow_count(pieces, word), (pieces, word)


def test_sample_documents(spark, tiny):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = set(vocabulary)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()]
    rows += [(None, None), (-1, ""), (-1, ""), (-2, "x\x0b\x85 " * 9000)]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int")
    expected = []
    for doc, text in rows:
        words = (text or "").encode().split()
        expected.append((doc, len(words), sum(slow_count(pieces, b" " + w) for w in words)))
    got = token_counts.count_tokens(table, vocabulary).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(table.limit(0), vocabulary).collect() == []


def test_long_words_are_counted_but_not_kept():
    from faultlens.llm.token_counts import PieceCounter, _WordCounts

    counts = _WordCounts(PieceCounter([b" ", b"a", b"aa"]))
    assert [counts[b"a" * n] for n in (2, 64, 65, 5001)] == [2, 33, 34, 2502]
    assert set(counts) == {b"aa", b"a" * 64}
