"""Approximate distinct counts and percentiles with stated error bounds.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), merged
map-side, so a group of any size costs one small sketch per map task. Small
groups are then recounted exactly: a sketch estimate never exceeds a handful
when the true count is at most ten, so every group estimated at or below
``exact_below`` is recounted with an exact distinct count over its own rows
only. Large groups keep the sketch estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import SITE_KEY, STAT_KEY
from .measures import count_sites

DEFAULT_RSD = 0.02
DEFAULT_EXACT_BELOW = 64


def _all_present(columns: Sequence[str]) -> Column:
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return present


def approx_distinct(
    df: DataFrame,
    group: Sequence[str],
    values: Sequence[str],
    alias: str,
    rsd: float = DEFAULT_RSD,
    exact_below: int = DEFAULT_EXACT_BELOW,
) -> DataFrame:
    """Estimated distinct ``values`` tuples per ``group``; exact for small groups.

    Tuples with a null are not counted. ``rsd`` is the sketch's relative
    standard deviation.
    """
    group = list(group)
    present = F.when(_all_present(values), F.xxhash64(*values))
    estimates = df.groupBy(*group).agg(F.approx_count_distinct(present, rsd).alias("_estimate"))
    small = estimates.filter(F.col("_estimate") <= exact_below).select(*group)
    exact = (
        df.join(small, group, "left_semi")
        .filter(_all_present(values))
        .groupBy(*group)
        .agg(F.count_distinct(*values).alias("_exact"))
    )
    return estimates.join(exact, group, "left").select(
        *group, F.coalesce("_exact", F.when(F.col("_estimate") <= exact_below, F.lit(0)), "_estimate").alias(alias)
    )


def approx_site_count(tickets: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated sites per (province, city, acs_way, fault): distinct (detail, user_id, fault_type)."""
    rest = [c for c in SITE_KEY if c not in STAT_KEY]
    return approx_distinct(tickets, STAT_KEY, rest, "est_sites", rsd)


def approx_users_per_city(tickets: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct customers per (province, city), over rows with all three present."""
    rows = tickets.filter(_all_present(["province", "city", "user_id"]))
    return approx_distinct(rows, ["province", "city"], ["user_id"], "est_users", rsd)


PERCENTILES = (0.5, 0.9, 0.99)
DEFAULT_ACCURACY = 10_000


def approx_site_num_percentiles(tickets: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per province: exact site count and approximate 50th, 90th and 99th percentile of tickets per site.

    Each percentile is an actual ``num`` value whose rank is within
    1/``accuracy`` of the site count of the exact rank.
    """
    sites = count_sites(tickets)
    summary = sites.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.percentile_approx("num", list(PERCENTILES), accuracy).alias("_p"),
    )
    return summary.select(
        "province",
        "n_sites",
        *[F.col("_p")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )
