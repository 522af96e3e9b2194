"""Plain text: one string row per record, with a caller-chosen record separator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import few_listing_tasks

CRLF = "\r\n"


def read_text(spark: SparkSession, path: str, line_sep: str = CRLF) -> DataFrame:
    """One row per record (column ``value``), without its separator; empty records are kept."""
    with few_listing_tasks(spark):
        return spark.read.option("lineSep", line_sep).text(path)


def write_text(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write a single string column, one record per row, to a folder that must not exist."""
    if len(df.columns) != 1:
        raise ValueError(f"text output needs exactly one string column, got {df.columns}")
    df.write.mode("errorifexists").option("lineSep", line_sep).text(path)
