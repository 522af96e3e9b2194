"""Dashboard reports over clean tickets, sites and statistics.

Each report is a small aggregate numbered 1..n as ``id`` in a stated total
order. Reports whose size is bounded by a fixed k use a top-k plan; the others
use the distributed numbering of ``number_rows``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import Order, asc, desc, sort_columns
from ..schema import NO_MOOD, RISK_TIER_LABELS, SITE_KEY
from .relational import number_rows, top_k, union_by_name

# First day counted by the monthly trend.
TREND_START = dt.date(2016, 1, 1)


def _city_totals(stats: DataFrame, measure: str, alias: str) -> DataFrame:
    totals = stats.groupBy("province", "city").agg(F.sum(measure).alias(alias))
    return number_rows(totals, asc("province") + desc(alias) + asc("city"), "id")


def city_fault_totals(stats: DataFrame) -> DataFrame:
    """Tickets per city, numbered by province, then most tickets first."""
    return _city_totals(stats, "fault_num", "fault_sum")


def city_site_totals(stats: DataFrame) -> DataFrame:
    """Sites per city, numbered by province, then most sites first."""
    return _city_totals(stats, "fault_address_num", "address_sum")


def top_faults(sites: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` faults with the most tickets nationwide."""
    totals = sites.groupBy("fault").agg(F.sum("num").alias("sum"))
    return top_k(totals, desc("sum") + asc("fault"), k, "id")


def fault_type_totals(sites: DataFrame) -> DataFrame:
    """Tickets per fault type, most first."""
    totals = sites.groupBy("fault_type").agg(F.sum("num").alias("sum"))
    return number_rows(totals, desc("sum") + asc("fault_type"), "id")


def top_access_methods(stats: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` access methods in the most statistics groups (a group count, not tickets)."""
    totals = stats.groupBy("acs_way").agg(F.count(F.lit(1)).alias("sum"))
    return top_k(totals, desc("sum") + asc("acs_way"), k, "id")


def province_total(stats: DataFrame, measure: str) -> DataFrame:
    """One statistics measure summed per province as ``sum``, largest first."""
    totals = stats.groupBy("province").agg(F.sum(measure).alias("sum"))
    return number_rows(totals, desc("sum") + asc("province"), "id")


def province_sites(stats: DataFrame) -> DataFrame:
    return province_total(stats, "fault_address_num")


def province_repeat_sites(stats: DataFrame) -> DataFrame:
    return province_total(stats, "again_address_num")


def province_faults(stats: DataFrame) -> DataFrame:
    return province_total(stats, "fault_num")


def province_repeat_faults(stats: DataFrame) -> DataFrame:
    return province_total(stats, "again_num")


def province_contrast(stats: DataFrame) -> DataFrame:
    """The four province comparisons side by side, in one aggregation."""
    return stats.groupBy("province").agg(
        *[
            F.sum(c).alias(c)
            for c in ("fault_address_num", "again_address_num", "fault_num", "again_num")
        ]
    )


PORTRAIT_COLUMNS = ["user_id", "user_number", "province", "detail", "mood"]
PORTRAIT_ORDER = asc("province", "user_id", "user_number", "detail", "mood")


def mood_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets where the customer showed a mood, with who and where."""
    return tickets.filter(F.col("mood") != NO_MOOD).select(*PORTRAIT_COLUMNS)


def user_portrait(tickets: DataFrame) -> DataFrame:
    """Every mood-bearing ticket (no dedup), numbered by province and customer."""
    return number_rows(mood_tickets(tickets), PORTRAIT_ORDER, "id")


def portrait_mood_counts(tickets: DataFrame) -> DataFrame:
    """Mood-bearing tickets and distinct customers per province and mood."""
    return mood_tickets(tickets).groupBy("province", "mood").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("user_id").alias("users")
    )


def _tier_counts(sites: DataFrame) -> DataFrame:
    num = F.col("num")
    return sites.agg(
        F.count_if(num == 1).alias("t1"),
        F.count_if(num == 2).alias("t2"),
        F.count_if(num == 3).alias("t3"),
        F.count_if(num > 3).alias("t4"),
    )


def risk_tiers(sites: DataFrame) -> DataFrame:
    """Sites per repeat-risk tier: 1, 2, 3 and more than 3 tickets.

    A tier among the first three without sites has no row; the high tier always
    has one, with a null count when empty. Numbered by count (nulls first), then tier.
    """
    labels = RISK_TIER_LABELS
    stacked = _tier_counts(sites).selectExpr(
        "stack(4, "
        + ", ".join(f"'{label}', t{i + 1}" for i, label in enumerate(labels))
        + ") AS (type, count)"
    )
    tiers = stacked.select("type", F.nullif(F.col("count"), F.lit(0)).alias("count")).filter(
        F.col("count").isNotNull() | (F.col("type") == labels[3])
    )
    order = sort_columns([Order("count", nulls_last=False), Order("type")])
    return tiers.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("long"))


def union_tiers(sites: DataFrame) -> DataFrame:
    """The four tier counts as separate tables stacked by column name.

    The high tier's table lists its columns in reverse order; matching by name
    lines them up. Equals ``risk_tiers`` without its id.
    """
    num = F.col("num")
    parts = []
    for n, label in zip((1, 2, 3), RISK_TIER_LABELS):
        counted = sites.filter(num == n).agg(F.count(F.lit(1)).alias("count"))
        parts.append(counted.filter(F.col("count") > 0).select(F.lit(label).alias("type"), "count"))
    high = sites.filter(num > 3).agg(F.count(F.lit(1)).alias("count"))
    parts.append(high.select(F.nullif(F.col("count"), F.lit(0)).alias("count"), F.lit(RISK_TIER_LABELS[3]).alias("type")))
    return union_by_name(parts).select("type", "count")


def monthly_trend(tickets: DataFrame, start: dt.date = TREND_START) -> DataFrame:
    """Tickets per province and 'yyyy-MM' month from ``start`` on; empty months are absent."""
    recent = tickets.filter(F.col("fault_time") >= F.lit(start))
    counts = recent.groupBy("province", F.date_format("fault_time", "yyyy-MM").alias("fault_time")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return number_rows(counts, asc("province", "fault_time"), "id")


def repeat_sites(sites: DataFrame) -> DataFrame:
    """Every site with repeat faults and its repeats (tickets beyond the first)."""
    return sites.filter(F.col("num") > 1).select(*SITE_KEY, "num", (F.col("num") - 1).alias("repeats"))


def user_fault_summary(tickets: DataFrame) -> DataFrame:
    """Per customer: tickets, sites, repeat tickets, first and last fault day.

    Sites are counted first (with their day range), then rolled up per user, so
    a customer with a large share of all tickets is reduced map-side twice.
    """
    per_site = tickets.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("num"),
        F.min("fault_time").alias("first_fault"),
        F.max("fault_time").alias("last_fault"),
    )
    return per_site.groupBy("user_id").agg(
        F.sum("num").alias("tickets"),
        F.count(F.lit(1)).alias("sites"),
        F.sum(F.when(F.col("num") > 1, F.col("num") - 1).otherwise(0)).alias("repeat_tickets"),
        F.min("first_fault").alias("first_fault"),
        F.max("last_fault").alias("last_fault"),
    )


def repeat_fault_rate(tickets: DataFrame) -> DataFrame:
    """Per province, city and month: clean tickets, repeat tickets and their share.

    A ticket is a repeat unless it is its site's first (earliest fault day).
    Repeats in a month are its tickets minus the sites whose first ticket fell
    in it, so two aggregations suffice and no ticket is matched to its site.
    """
    month = F.date_format("fault_time", "yyyy-MM")
    per_month = tickets.groupBy("province", "city", month.alias("month")).agg(F.count(F.lit(1)).alias("tickets"))
    firsts = (
        tickets.groupBy(*SITE_KEY)
        .agg(F.min("fault_time").alias("first_day"))
        .groupBy("province", "city", F.date_format("first_day", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_sites"))
    )
    joined = per_month.join(firsts, ["province", "city", "month"], "left")
    repeats = F.col("tickets") - F.coalesce(F.col("new_sites"), F.lit(0))
    return joined.select(
        "province",
        "city",
        "month",
        "tickets",
        repeats.alias("repeat_tickets"),
        F.round(repeats / F.col("tickets"), 6).alias("repeat_rate"),
    )


LATENESS_DAYS = 30


def late_arrivals(landed: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per province and fault month: landed tickets, those that landed more than
    ``lateness_days`` after their fault day, and the longest delay in days.

    Delays are counted in UTC days from received_at to fault_time. Rows without
    a province or fault day are left out. This is what a lateness allowance of
    ``lateness_days`` would drop from a stream ordered by arrival.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(arrived, F.col("fault_time"))
    rows = landed.filter(F.col("province").isNotNull() & F.col("fault_time").isNotNull())
    return rows.groupBy("province", F.date_format("fault_time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(delay > lateness_days).alias("late_tickets"),
        F.max(delay).alias("max_delay_days"),
    )
