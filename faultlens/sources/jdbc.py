"""Relational databases over JDBC.

Connection details come from the caller. Reads can be split into parallel
ranges of a numeric column; writes support append, overwrite (which truncates,
so the table definition survives), ignore and error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .csv import read_csv

SAVE_MODES = ("append", "overwrite", "ignore", "error")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A database table; split on ``column`` into ``num_partitions`` ranges when given.

    Bounds only shape the ranges: rows outside them are still read, by the
    first and last range.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table`` in ``mode``; overwrite truncates instead of dropping the table."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    props = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def csv_to_jdbc(
    spark: SparkSession,
    path: str,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Load a CSV folder with a header into ``table``, every column as text."""
    write_jdbc(read_csv(spark, path), url, table, mode, properties)
