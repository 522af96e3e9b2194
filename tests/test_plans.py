"""Physical plans stay on the JVM, prune columns, push filters and never funnel rows into one task."""

from __future__ import annotations

import pytest

from faultlens.operators import measures
from faultlens.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs whose plans aggregate or deduplicate ticket-level rows.
AGGREGATING = [
    "cleanse_tickets",
    "dedup_tickets",
    "site_count",
    "fault_count",
    "join_all_measures",
    "province_contrast",
    "portrait_mood_counts",
    "user_fault_summary",
    "county_fault_statistics",
    "town_fault_statistics",
    "approx_site_count",
    "approx_site_num_percentiles",
    "upsert_source_data",
    "repeat_fault_rate",
    "export_quality_report",
    "quarantine_ticket_lines",
]

ALL_JOBS = AGGREGATING + [
    "cleanse_step_counts",
    "fault_sites",
    "fault_statistics",
    "city_fault_totals",
    "top_faults",
    "risk_tiers",
    "monthly_trend",
    "user_portrait",
    "number_rows",
    "top_k",
    "parse_tickets",
    "segment_addresses",
    "filter_counties",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_in_batch_plans(spark, tiny, name):
    text = plan(getattr(batch, name)(spark, tiny))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", AGGREGATING)
def test_no_single_partition_exchange(spark, tiny, name):
    assert "SinglePartition" not in plan(getattr(batch, name)(spark, tiny))


def test_statistics_scan_reads_only_needed_columns(spark, tiny):
    sites = measures.count_sites(spark.read.parquet(f"{tiny}/source_data.parquet"))
    text = plan(measures.unnumbered_statistics(sites))
    assert "user_number" not in text and "mood" not in text and "fault_time" not in text
    assert "IsNotNull(province)" in text or "isnotnull(province" in text


def test_trend_pushes_date_filter_into_scan(spark, tiny):
    recent = spark.read.parquet(f"{tiny}/source_data.parquet")
    from faultlens.operators import reports

    counts = reports.mood_tickets(recent)
    assert "Not(EqualTo(mood," in plan(counts)
    from pyspark.sql import functions as F

    since = recent.filter(F.col("fault_time") >= F.lit(reports.TREND_START)).groupBy("province").count()
    assert "GreaterThanOrEqual(fault_time,2016-01-01)" in plan(since)
