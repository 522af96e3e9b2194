"""The load timestamp stamped on published tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting that holds the run's load time, so every table stamped in one
# run gets the same value. A scheduler may set it to the logical run time.
AS_OF_CONF = "spark.faultlens.asOf"


def resolve_as_of(spark: SparkSession, as_of: dt.datetime | str | None = None) -> dt.datetime:
    """The load time of this run: ``as_of`` if given, else read once and remembered."""
    if as_of is not None:
        return _parse(as_of)
    stored = spark.conf.get(AS_OF_CONF, None)
    if stored:
        return _parse(stored)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    spark.conf.set(AS_OF_CONF, now.isoformat(sep=" "))
    return now


def _parse(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return dt.datetime.fromisoformat(str(value).replace("T", " "))


def as_of_literal(as_of: dt.datetime) -> Column:
    """The load time (a UTC wall-clock value) as a timestamp literal, whatever the session time zone."""
    epoch = dt.datetime(1970, 1, 1)
    micros = (as_of - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def stamp_load_time(df: DataFrame, as_of: dt.datetime, column: str = "insert_time") -> DataFrame:
    """Add one load timestamp, the same on every row, as ``column``."""
    return df.withColumn(column, as_of_literal(as_of))
