"""Fault statistics as they stood at the start of every past month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MEASURE_COLUMNS, SITE_KEY, STAT_KEY
from .cleanse import fill_defaults, filter_access_method, filter_field_lengths, require_fields

_DAY = 86_400_000_000  # microseconds


def _month_after(moment: Column) -> Column:
    """The number, counted from year 0, of the first month that starts (in UTC) after a moment."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / _DAY).cast("int"))
    return F.year(day) * 12 + F.month(day)


def _month_from(moment: Column) -> Column:
    """The number of the first month that starts at or after a moment."""
    return _month_after(F.timestamp_micros(F.unix_micros(moment) - 1))


def _month_start(month: Column) -> Column:
    day = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return F.timestamp_micros(F.unix_date(day).cast("long") * _DAY)


def _site_measures(tickets: Column) -> dict[str, Column]:
    """A site's part in each measure, given its number of tickets."""
    return dict(zip(MEASURE_COLUMNS, [
        (tickets > 0).cast("long"), (tickets > 1).cast("long"), tickets, F.greatest(tickets - 1, F.lit(0)),
    ]))


def statistics_as_reported(versions: DataFrame) -> DataFrame:
    """The four measures per report month and (province, city, acs_way, fault), from ticket versions.

    At the start of a month a ticket counts with the version valid then, if that
    version would be a clean ticket. Only changes are counted: a version adds a
    ticket to its site in one month and takes it away in another; from a site's
    running count follow changes of the measures, and their running sums are
    spread over the months without a change. No ticket is repeated per month.
    """
    first, last = versions.agg(_month_after(F.min("valid_from")), _month_after(F.max("valid_from"))).first()
    clean = filter_field_lengths(filter_access_method(fill_defaults(require_fields(versions))))
    since, until = (F.greatest(_month_from(F.col(c)), F.lit(first or 0)) for c in ("valid_from", "valid_to"))
    turns = F.array(
        F.struct(since.alias("month"), F.lit(1).cast("long").alias("change")),
        F.struct(F.when(F.col("valid_to").isNotNull(), until).alias("month"), F.lit(-1).cast("long").alias("change")),
    )
    changes = clean.select(*SITE_KEY, F.inline(turns)).filter(F.col("month").isNotNull())
    changes = changes.groupBy(*SITE_KEY, "month").agg(F.sum("change").alias("change")).filter("change <> 0")
    now = F.sum("change").over(Window.partitionBy(*SITE_KEY).orderBy("month"))
    sites = changes.withColumn("now", now).withColumn("before", F.col("now") - F.col("change"))
    was, became = _site_measures(F.col("before")), _site_measures(F.col("now"))
    groups = sites.groupBy(*STAT_KEY, "month").agg(*[F.sum(became[m] - was[m]).alias(m) for m in MEASURE_COLUMNS])
    in_group = Window.partitionBy(*STAT_KEY).orderBy("month")
    levels = groups.select(
        *STAT_KEY,
        F.sequence("month", F.lead("month", 1, (last or 0) + 1).over(in_group) - 1).alias("months"),
        *[F.sum(m).over(in_group).alias(m) for m in MEASURE_COLUMNS],
    )
    levels = levels.filter("fault_num > 0").withColumn("month", F.explode("months"))
    return levels.select(_month_start(F.col("month")).alias("report_time"), *STAT_KEY, *MEASURE_COLUMNS)
