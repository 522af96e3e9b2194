"""Benchmark overlap against a search of every window in every document."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from faultlens.llm import decontamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_overlap(documents, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in documents:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if got := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= got
        out.append((doc, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def overlap(spark, documents, items):
    docs = spark.createDataFrame([(d, t, 0) for d, t in documents], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, hash string")
    rows = decontamination.benchmark_overlap(docs, bench).collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "The", "the", "Ünder", "x1", "zz"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ", ", "\n", "\0"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 12, 13, 14, 25, 40, 60])]
    items += [(90, None), (91, ""), (92, "!!!"), (None, text(20)), (3, items[7][1])]
    documents = [(0, None), (1, ""), (2, " . "), (3, "c"), (4, "x " * 20_000)]
    for i in range(5, 60):
        inside = words_of(rng.choice(items)[1])
        start = rng.randrange(max(1, len(inside)))
        quoted = " ".join(inside[start : start + rng.randint(1, 30)])
        documents.append((i, " ".join(["far", text(rng.randint(0, 30)), quoted, text(rng.randint(0, 200))])))
    documents += [documents[-1], (None, items[8][1])]
    expected = [(d, n, h, [i for i in items_ if i != "None"], c) for d, n, h, items_, c in slow_overlap(documents, items)]
    assert overlap(spark, documents, items) == expected


def test_empty_tables(spark):
    assert overlap(spark, [], [(1, "a b")]) == []
    assert overlap(spark, [(1, "a b")], []) == [(1, 2, 0, [], False)]


def test_sample_documents(spark, tiny):
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(tiny, "benchmark.parquet"))
    rows = decontamination.benchmark_overlap(documents, benchmark).collect()
    expected = slow_overlap(
        [tuple(r) for r in documents.select("doc_id", "text").collect()],
        [tuple(r) for r in benchmark.select("item_id", "text").collect()],
    )
    assert sorted((tuple(r) for r in rows), key=str) == expected
    bad = {r[0] for r in expected if r[4]}
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert bad and kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in expected} - bad
    assert kept.filter(F.col("doc_id").isin(list(bad))).count() == 0


def test_clean_documents_stay_beside_contaminated_ones_with_their_id(spark):
    quote, clean = "one two three four five", "nothing of the kind"
    rows = [(None, quote), (None, clean), (None, None), (7, quote), (7, clean), (7, clean), (8, quote)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.remove_contaminated(docs, spark.createDataFrame([(1, quote)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([r for r in rows if r[1] != quote], key=str)


def test_passage_in_many_documents_and_items(spark):
    shared = " ".join(f"w{i}" for i in range(15))
    items = [(i, f"a{i} {shared} b{i % 3}") for i in range(200)]
    documents = [(i, f"c{i % 7} {shared} b{i % 5}") for i in range(300)]
    assert overlap(spark, documents, items) == slow_overlap(documents, items)
