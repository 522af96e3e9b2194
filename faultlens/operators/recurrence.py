"""How faults come back: accounts with many repeats, time between tickets, follow-up faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import asc, desc
from ..schema import SITE_KEY, UNKNOWN_ADDRESS
from .relational import number_rows

FOLLOW_UP_DAYS = 30
PREMISES = ["province", "city", "user_id", "detail"]


def hot_accounts(sites: DataFrame) -> DataFrame:
    """Accounts with repeat tickets, ranked within their province, with their share of its repeats.

    All accounts are numbered once across the table; a province's ranks start
    from its first number, so no province is ranked in a single task.
    """
    repeats = (
        sites.filter(F.col("num") > 1).groupBy("province", "user_id").agg(F.sum(F.col("num") - 1).alias("repeat_tickets"))
    )
    numbered = number_rows(repeats, asc("province") + desc("repeat_tickets") + asc("user_id"), "_position")
    provinces = numbered.groupBy("province").agg(F.sum("repeat_tickets").alias("_total"), F.min("_position").alias("_first"))
    return numbered.join(provinces, "province").select(
        "province",
        "user_id",
        "repeat_tickets",
        (F.col("repeat_tickets") / F.col("_total")).alias("share"),
        (F.col("_position") - F.col("_first") + 1).alias("rank"),
    )


def repeat_fault_intervals(tickets: DataFrame) -> DataFrame:
    """Per site with at least two tickets: the median and longest days between consecutive ones.

    Tickets are first counted per site and day, so a site's window holds at
    most one row a day however many tickets it has.
    """
    days = tickets.groupBy(*SITE_KEY, "fault_time").agg(F.count(F.lit(1)).alias("_n"))
    before = F.lag("fault_time").over(Window.partitionBy(*SITE_KEY).orderBy("fault_time"))
    days = days.withColumn("_gap", F.datediff("fault_time", before))
    # A day's first ticket follows the previous day's last; the others follow at once.
    gaps = F.array(
        F.struct(F.col("_gap").alias("gap"), F.lit(1).cast("long").alias("times")),
        F.struct(F.lit(0).alias("gap"), (F.col("_n") - 1).alias("times")),
    )
    return (
        days.select(*SITE_KEY, F.inline(gaps))
        .groupBy(*SITE_KEY)
        .agg(
            F.sum("times").alias("tickets"),
            F.percentile("gap", F.lit(0.5), F.col("times")).alias("median_days"),
            F.max(F.when(F.col("times") > 0, F.col("gap"))).alias("longest_days"),
        )
        .filter(F.col("tickets") > 1)
    )


def fault_follow_ups(tickets: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """How often each fault is followed by another at the same premises 1 to ``days`` days later.

    share is the part of the fault's tickets so followed; lift compares it with
    the part of all tickets. Tickets without an address are left out. They are
    counted per premises, day and fault first, which bounds every window frame.
    """
    counts = (
        tickets.filter(F.col("detail") != UNKNOWN_ADDRESS)
        .groupBy(*PREMISES, F.unix_date("fault_time").alias("_day"), "fault")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    later = Window.partitionBy(*PREMISES).orderBy("_day").rangeBetween(1, days)
    followed = (
        counts.withColumn("_later", F.collect_set("fault").over(later))
        .select("fault", "_n", F.explode("_later").alias("next_fault"))
        .groupBy("fault", "next_fault")
        .agg(F.sum("_n").alias("followed"))
    )
    per_fault = counts.groupBy("fault").agg(F.sum("_n").alias("tickets"))
    overall = followed.groupBy("next_fault").agg(F.sum("followed").alias("_followed"))
    everything = per_fault.agg(F.sum("tickets").alias("_all"))  # one row
    share = F.col("followed") / F.col("tickets")
    return (
        followed.join(per_fault, "fault")
        .join(overall, "next_fault")
        .join(F.broadcast(everything))
        .select(
            "fault", "next_fault", "tickets", "followed", share.alias("share"),
            (share / (F.col("_followed") / F.col("_all"))).alias("lift"),
        )
    )
