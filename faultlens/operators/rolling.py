"""Distinct customers over sliding date ranges, merged from stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 12  # 4096 registers: a standard error of 1.6 %
RANGES = (30, 365)


def daily_accounts(tickets: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(province, day, accounts): a mergeable HyperLogLog sketch of each day's customers."""
    return tickets.groupBy("province", F.col("fault_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(sketch_bits)).alias("accounts")
    )


def _merged(first: Column, second: Column) -> Column:
    return F.coalesce(F.hll_union(first, second), first, second)


def rolling_accounts(daily: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """Per province and calendar day, the estimated customers of the last ``ranges`` days: accounts_<days>.

    Days are cut into blocks as long as the range, and sketches are merged from
    each block's start up to a day and from a day to its block's end. Any range
    then is the merge of two sketches, however long it is.
    """
    last = daily.agg(F.max("day").alias("_last"))  # one row
    spans = daily.groupBy("province").agg(F.min("day").alias("_first")).join(F.broadcast(last))
    start = F.date_sub("_first", max(ranges) - 1)
    calendar = spans.select("province", "_first", F.explode(F.sequence(start, F.col("_last"))).alias("day"))
    days = calendar.join(daily, ["province", "day"], "left")
    in_province = Window.partitionBy("province").orderBy("day")
    for length in ranges:
        block = Window.partitionBy("province", F.floor(F.unix_date("day") / length))
        union = F.hll_union_agg("accounts")
        days = days.withColumns({
            "_up_to": union.over(block.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)),
            "_from": union.over(block.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)),
        })
        estimate = F.hll_sketch_estimate(_merged(F.lag("_from", length - 1).over(in_province), F.col("_up_to")))
        days = days.withColumn(f"accounts_{length}", F.coalesce(estimate, F.lit(0))).drop("_up_to", "_from")
    return days.filter(F.col("day") >= F.col("_first")).select("province", "day", *[f"accounts_{n}" for n in ranges])
