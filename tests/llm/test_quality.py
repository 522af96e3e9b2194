"""Quality measures against a plain reading of their definitions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from faultlens.llm import quality


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_definitions(spark, tiny):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "x\n x\nx\n\nx\r\nx\r", "é🙂 ñ\x0bb\x1fc\x85d", "ab " * 30_000]
    texts += ["".join(rng.choice(["a", "b", "C", "#", "é"]) + rng.choice(" \n\t") for _ in range(rng.randint(0, 300))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(0, None), (None, "a b")]
    rows += [tuple(r) for r in spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = quality.judge(table).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((i, *slow_measures(t)) for i, t in rows), key=str)
    assert not any(r.kept and r.base_failed for r in got)
    kept = quality.keep_good(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = quality.judge(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = judged.filter("not base_failed").join(labels, "doc_id").collect()
    assert len(rows) > 200
    assert all(r.kept for r in rows if r.quality == 1)
    assert not any(r.kept for r in rows if r.quality == 0)


def test_verdict_does_not_depend_on_rule_order(spark, tiny):
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    rules = list(quality.BASE_RULES + quality.STYLE_RULES)
    counts = {documents.filter(quality.cascade(order, documents.text)).count() for order in (rules, rules[::-1])}
    assert len(counts) == 1
    empty = documents.limit(0)
    assert quality.judge(empty).count() == 0 and quality.keep_good(empty).count() == 0


def test_rules_run_by_rejections_per_cost(spark, tiny):
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    half = lambda text: F.length(text) % 2 == 0
    dear = quality.Rule("dear", lambda text, m: half(text) & (m["n_repeat_words"] >= 0))
    cheap = quality.Rule("cheap", lambda text, m: half(text))
    idle = quality.Rule("idle", lambda text, m: F.length(text) < 0)
    for _ in range(3):
        assert [r.name for r in quality.order_rules(documents, [idle, dear, cheap])] == ["cheap", "idle", "dear"]
