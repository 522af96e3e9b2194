"""Packed pieces put together give back every document's token ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from faultlens.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_round_trip(spark, documents, tokenizer_path, capacity):
    """Tokenise whole texts with the library itself and compare with the pieces."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = packing.pack(documents, tokenizer_path, capacity=capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    rows = documents.select("doc_id", "text").collect()
    assert len(by_doc) == len(rows)
    for doc_id, text in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        joined = []
        for start, ids, total in sorted(by_doc[doc_id]):
            assert start == len(joined) and total == len(expected)
            joined += ids
        assert joined == expected
    fills = []
    for sequence in range(len(by_sequence)):
        at = 0
        for offset, length in sorted(by_sequence[sequence]):
            assert offset == at
            at += length
        fills.append(at)
    assert all(f == capacity for f in fills[:-1]) and 0 < fills[-1] <= capacity


def test_sample_documents(spark, tiny, tokenizer_path):
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet")).repartition(5)
    check_round_trip(spark, documents, tokenizer_path, packing.CAPACITY)


def test_odd_texts(spark, tokenizer_path):
    rng = random.Random(3)
    alphabet = "aZ9é'́  \x1c\x85\x0b \t\n.ñ漢字🙂ΑΣ'sİ"
    texts = [None, "", " ", "x " * 9000, "don't  it's\r\nwe'LL", "<|endoftext|> a<|startoftext|>b"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(7)
    check_round_trip(spark, documents, tokenizer_path, 64)


def test_empty_table_and_repeated_rows(spark, tokenizer_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, tokenizer_path).collect() == []
    twice = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "x")], "doc_id long, text string")
    pieces = packing.pack(twice, tokenizer_path).collect()
    assert sorted(str(p.doc_id) for p in pieces) == ["1", "1", "None"]
    assert sum(p.length for p in pieces) == 3 + 3 + 2
