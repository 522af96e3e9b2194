"""The corpus pipeline end to end."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_document_columns_and_pack_every_survivor(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = {r.doc_id: r for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        after = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns, name
        assert len(after) == len(set(after)) and set(after) < before, name
        before = set(after)
    labelled = [labels[i] for i in before if i in labels]
    assert all(r.quality == 1 for r in labelled)
    assert sum(r.toxic for r in labelled) <= 0.02 * len(labelled)
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed == before


def test_clashing_columns_and_copies_without_an_id(spark, data_root):
    """Columns named like the stages' own pass unchanged, and one of several copies without an id stays."""
    folder = os.path.join(data_root, "sf0.001")
    given = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    text = given.filter("lang = 'en' and length(text) between 800 and 2000").orderBy("doc_id").first().text
    own = {"toxicity": 0.77, "is_toxic": "no", "toxicity_by_category": 1, "_key": 2, "_bad": 3, "key": 4, "name": 5, "document": 6, "kept": 7, "_m": 8}
    schema = "doc_id long, text string, toxicity double, is_toxic string, " + ", ".join(f"{c} int" for c in list(own)[2:])
    docs = spark.createDataFrame([(i, text, *own.values()) for i in [None] * 5], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        rows = docs.collect()
        assert rows and all(r.asDict() == {"doc_id": None, "text": text, **own} for r in rows), name
    assert len(rows) == 1
