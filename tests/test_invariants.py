"""Laws that tie the measures and reports together, and independence from input layout."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultlens.operators import cleanse, measures, reports

AS_OF = dt.datetime(2024, 1, 1)


@pytest.fixture(params=["tiny", "odd"])
def source(spark, request):
    folder = request.getfixturevalue(request.param)
    return spark.read.parquet(f"{folder}/source_data.parquet")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_measure_laws(source):
    stats = measures.unnumbered_statistics(measures.count_sites(source))
    broken = stats.filter(
        (F.col("fault_num") != F.col("fault_address_num") + F.col("again_num"))
        | (F.col("again_address_num") > F.least("fault_address_num", "again_num"))
    )
    assert broken.count() == 0


def test_report_totals_agree(source):
    sites = measures.count_sites(source)
    stats = measures.unnumbered_statistics(sites)
    tickets = source.count()
    assert _total(sites, "num") == tickets
    assert _total(reports.city_fault_totals(stats), "fault_sum") == tickets
    assert _total(reports.fault_type_totals(sites), "sum") == tickets
    assert _total(reports.province_faults(stats), "sum") == tickets
    site_total = sites.count()
    assert _total(reports.city_site_totals(stats), "address_sum") == site_total
    assert _total(reports.province_sites(stats), "sum") == site_total
    assert _total(reports.risk_tiers(sites), "count") == site_total
    repeat = reports.repeat_sites(sites)
    assert repeat.count() == _total(stats, "again_address_num")
    assert _total(repeat, "repeats") == _total(stats, "again_num")


def test_ids_are_exactly_one_to_n(source):
    for df in (reports.user_portrait(source), reports.monthly_trend(source), measures.fault_sites(source, AS_OF)):
        col = "fault_id" if "num" in df.columns else "id"
        ids = sorted(r[0] for r in df.select(col).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_results_do_not_depend_on_input_layout(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_tickets.parquet")
    shuffled = raw.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = sorted(tuple(r) for r in cleanse.cleanse_tickets(raw).collect())
    b = sorted(tuple(r) for r in cleanse.cleanse_tickets(shuffled).collect())
    assert a == b
    source = spark.read.parquet(f"{odd}/source_data.parquet")
    numbered = sorted(tuple(r) for r in reports.user_portrait(source).collect())
    renumbered = sorted(tuple(r) for r in reports.user_portrait(source.repartition(5, F.rand(1))).collect())
    assert [r[:5] for r in numbered] == [r[:5] for r in renumbered]


def test_cleansing_is_idempotent(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_tickets.parquet")
    once = cleanse.cleanse_tickets(raw)
    twice = cleanse.cleanse_tickets(once.withColumn("received_at", F.current_timestamp()))
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
