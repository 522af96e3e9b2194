"""The toxicity chain on held-out texts. The insults are invented words made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faultlens.llm import toxicity

STEMS = {"aa": ["blorfen", "krumpel"], "bb": ["zwixota", "quabblo"]}


def corpus(seed, size):
    rng = random.Random(seed)
    plain = [f"{a}{b}{c}" for a in ("ta", "ro", "mi") for b in ("ne", "lu", "so") for c in ("", "k", "nd", "st")]
    rows = []
    for i in range(size):
        lang, toxic = rng.choice(["aa", "bb"]), int(rng.random() < 0.25)
        words = rng.choices(plain, k=rng.randint(5, 200))
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS[lang]) + rng.choice(["", "s", "x", "ish"]) + rng.choice([".", ""]))
        rows.append((i, " ".join(words), lang, toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    train = spark.createDataFrame(corpus(1, 800), schema)
    labels = train.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (3, None), (99_999, 1)], "doc_id long, toxic int"))
    documents = train.drop("toxic").unionByName(spark.createDataFrame([(5, None, None)], "doc_id long, text string, lang string"))
    chain = toxicity.fit_chain(toxicity.labelled_sample(documents, labels))
    assert [link.category for link in chain.links][-1] == "toxic" and len(chain.links) == 3

    test = spark.createDataFrame(corpus(2, 800), schema)
    rows = toxicity.classify(test, chain).collect()
    assert len(rows) == 800
    assert sum(r.is_toxic == bool(r.toxic) for r in rows) >= 792

    odd = [(1, None, None), (1, None, None), (2, "", "aa"), (None, "blorfen " * 20_000, "zz"), (4, "123 !", "aa")]
    judged = toxicity.classify(spark.createDataFrame(odd, "doc_id long, text string, lang string"), chain).collect()
    assert [r.is_toxic for r in sorted(judged, key=lambda r: str(r.doc_id))] == [False, False, False, False, True]
    assert toxicity.classify(test.limit(0), chain).collect() == []


def test_no_toxic_examples(spark):
    documents = spark.createDataFrame([(1, "a b", "aa")], "doc_id long, text string, lang string")
    for labels in ([], [(1, 0)]):
        chain = toxicity.fit_chain(toxicity.labelled_sample(documents, spark.createDataFrame(labels, "doc_id long, toxic int")))
        scored = toxicity.classify(documents, chain)
        assert scored.filter(F.col("is_toxic")).count() == 0 and scored.count() == 1
