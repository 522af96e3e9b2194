"""Numbering and top-k laws: exact 1..n in the stated order, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faultlens.functions.ordering import asc, desc, keep_first
from faultlens.operators.relational import number_rows, top_k


def test_number_rows_is_gapless_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(13)
    numbered = number_rows(df, asc("k") + desc("v") + asc("i"), "row_id").collect()
    ids = sorted(r.row_id for r in numbered)
    assert ids == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    got = [(r.k, r.v, r.i) for r in sorted(numbered, key=lambda r: r.row_id)]
    assert got == expected


def test_number_rows_on_empty_table(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, asc("k")).count() == 0


def test_top_k_keeps_first_k(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "g int, v int").repartition(5)
    got = [(r.v, r["rank"]) for r in top_k(df, desc("v"), 3).orderBy("rank").collect()]
    assert got == [(99, 1), (98, 2), (97, 3)]
    assert top_k(df, desc("v"), 1000).count() == 100


def test_keep_first_treats_null_keys_as_one_group(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5), ("a", None)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in keep_first(df, ["k"], asc("v")).collect())
    assert got == [("", 1), ("a", 5)]


def test_number_rows_spreads_runs_of_equal_rows(spark):
    df = spark.createDataFrame([("same",)] * 4000 + [("other",)] * 10, "k string").repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the range partitions apart, however small
    try:
        numbered = number_rows(df, asc("k"), "row_id")
    finally:
        spark.conf.set(key, previous)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sorted(r.row_id for r in numbered.collect()) == list(range(1, 4011))
    assert max(sizes) < 4000


def test_keep_first_matches_brute_force(spark):
    from faultlens.functions.ordering import Order

    rng = random.Random(23)
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice([1, 2, 3, None]), rng.choice(["x", "y", "", None]), i)
        for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "k string, n int, s string, i int").repartition(6)
    order = [Order("n", descending=True, nulls_last=True), Order("s", nulls_last=False), Order("i")]
    got = {r.k: (r.n, r.s, r.i) for r in keep_first(df, ["k"], order).collect()}

    def key(r):
        n, s, i = r[1], r[2], r[3]
        return (n is None, -(n or 0), s is not None, s or "", i)

    expected = {}
    for r in sorted(rows, key=key):
        expected.setdefault(r[0], (r[1], r[2], r[3]))
    assert got == expected
