"""Fault sites and the regional fault measures built on them.

Counting runs in two aggregation stages, each with a map-side partial
aggregate: tickets to sites (grouped by the seven site columns), then sites to
measures (grouped by province, city, access method and fault). A hot customer
or city is reduced before either shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import asc, desc
from ..functions.timestamps import stamp_load_time
from ..schema import SITE_KEY, STAT_KEY
from .relational import inner_join_fill_zero, left_join, number_rows



def _repeat():
    """A site with more than one ticket."""
    return F.col("num") > 1


def count_sites(tickets: DataFrame, key: Sequence[str] = SITE_KEY) -> DataFrame:
    """One row per distinct site with ``num`` = its tickets (repeated rows each count)."""
    return tickets.groupBy(*key).agg(F.count(F.lit(1)).alias("num"))


# Numbering order of the published site table.
SITE_ORDER = asc("province", "city") + desc("num") + asc("detail", "user_id", "acs_way", "fault_type", "fault")


def fault_sites(tickets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sites numbered 1..n as ``fault_id`` (by province, city, most tickets first) and stamped.

    The site ``fault_id`` is a row number, unrelated to the tickets' fault_id.
    """
    numbered = number_rows(count_sites(tickets), SITE_ORDER, "fault_id")
    return stamp_load_time(numbered, as_of).select(*SITE_KEY, "num", "fault_id", "insert_time")


def site_measures(sites: DataFrame, key: Sequence[str] = STAT_KEY) -> DataFrame:
    """The four fault measures of every group, in one aggregation.

    fault_address_num: sites; again_address_num: sites with repeats; fault_num:
    tickets; again_num: repeat tickets (each site's tickets beyond its first).
    """
    return sites.groupBy(*key).agg(
        F.count(F.lit(1)).alias("fault_address_num"),
        F.count_if(_repeat()).alias("again_address_num"),
        F.sum("num").alias("fault_num"),
        F.sum(F.when(_repeat(), F.col("num") - 1).otherwise(0)).alias("again_num"),
    )


def site_count(sites: DataFrame) -> DataFrame:
    """Sites per (province, city, acs_way, fault)."""
    return sites.groupBy(*STAT_KEY).agg(F.count(F.lit(1)).alias("fault_address_num"))


def repeat_site_count(sites: DataFrame) -> DataFrame:
    """Sites with repeat faults per group; groups without any are absent."""
    return sites.filter(_repeat()).groupBy(*STAT_KEY).agg(F.count(F.lit(1)).alias("again_address_num"))


def fault_count(sites: DataFrame) -> DataFrame:
    """Tickets per group."""
    return sites.groupBy(*STAT_KEY).agg(F.sum("num").alias("fault_num"))


def repeat_fault_count(sites: DataFrame) -> DataFrame:
    """Repeat tickets per group; groups without repeats are absent."""
    return sites.filter(_repeat()).groupBy(*STAT_KEY).agg(F.sum(F.col("num") - 1).alias("again_num"))


def join_repeat_measures(totals: DataFrame, repeats: DataFrame) -> DataFrame:
    """Attach a repeat measure to its total; null where a group has no repeats."""
    return left_join(totals, repeats, STAT_KEY)


def join_all_measures(site_side: DataFrame, ticket_side: DataFrame) -> DataFrame:
    """Combine site-side and ticket-side measures; groups on both sides, nulls as 0."""
    joined = inner_join_fill_zero(
        site_side,
        ticket_side,
        STAT_KEY,
        ["fault_address_num", "again_address_num", "fault_num", "again_num"],
    )
    return joined.select(*STAT_KEY, "fault_address_num", "again_address_num", "fault_num", "again_num")


def unnumbered_statistics(sites: DataFrame) -> DataFrame:
    """The statistics measures without id and stamp; groups with a null key are dropped."""
    present = F.lit(True)
    for c in STAT_KEY:
        present = present & F.col(c).isNotNull()
    return site_measures(sites.filter(present), STAT_KEY)


STATISTICS_ORDER = asc(*STAT_KEY)


def fault_statistics(sites: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The flagship table: measures per group, numbered by group as ``statistics_id`` and stamped."""
    numbered = number_rows(unnumbered_statistics(sites), STATISTICS_ORDER, "statistics_id")
    return stamp_load_time(numbered, as_of)
