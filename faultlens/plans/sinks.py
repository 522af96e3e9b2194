"""Sink jobs: write a table in a row format and return what a reader gets back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TICKET_SCHEMA
from ..session import work_folder
from ..sources.csv import read_csv, write_csv
from ..sources.json import read_json, write_json
from ..sources.text import read_text, write_text
from .tables import read_table


def text_sink(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export lines written as a new text folder, read back one row per line."""
    target = target or work_folder(spark, "text")
    write_text(read_table(spark, tables_dir, "ticket_lines").select("line"), target)
    return read_text(spark, target, "\n")


def csv_sink(
    spark: SparkSession, tables_dir: str, target: str | None = None, single_file: bool = False
) -> DataFrame:
    """Clean tickets written as CSV with headers (replacing the folder), read back typed."""
    target = target or work_folder(spark, "csv")
    write_csv(read_table(spark, tables_dir, "source_data"), target, single_file=single_file)
    return read_csv(spark, target, schema=TICKET_SCHEMA)


def json_sink(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean tickets written as JSON Lines to a new folder, read back line by line."""
    target = target or work_folder(spark, "json")
    write_json(read_table(spark, tables_dir, "source_data"), target)
    return read_json(spark, target, multi_line=False, schema=TICKET_SCHEMA)


def jdbc_sink_modes(
    spark: SparkSession, tables_dir: str, url: str, table: str, properties: dict | None = None
) -> DataFrame:
    """Write clean tickets to a new database table through every save mode, in order.

    Steps: error (creates the table), ignore, append, overwrite (truncates and
    keeps the definition), error again (fails). Returns (step_no, mode,
    succeeded, rows_after) with the table's row count after each step.
    """
    from ..sources.jdbc import read_jdbc, write_jdbc

    tickets = read_table(spark, tables_dir, "source_data")
    steps = []
    for step_no, mode in enumerate(["error", "ignore", "append", "overwrite", "error"], start=1):
        try:
            write_jdbc(tickets, url, table, mode, properties)
            succeeded = True
        except Exception:
            succeeded = False
        steps.append((step_no, mode, succeeded, read_jdbc(spark, url, table, properties).count()))
    return spark.createDataFrame(steps, "step_no int, mode string, succeeded boolean, rows_after bigint")


def jdbc_scan(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str,
    properties: dict | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Export lines written to a database table and read back in parallel ranges of line_id."""
    from ..sources.jdbc import read_jdbc, write_jdbc

    lines = read_table(spark, tables_dir, "ticket_lines")
    write_jdbc(lines, url, table, "overwrite", properties)
    bounds = lines.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
    return read_jdbc(
        spark, url, table, properties, column="line_id", lower_bound=bounds["lo"] or 0,
        upper_bound=(bounds["hi"] or 0) + 1, num_partitions=num_partitions,
    )


def csv_to_jdbc(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "append",
    target: str | None = None,
) -> DataFrame:
    """Clean tickets written as CSV, loaded into a database table as text, and read back."""
    from ..sources.jdbc import csv_to_jdbc as load, read_jdbc

    target = target or work_folder(spark, "csv-load")
    write_csv(read_table(spark, tables_dir, "source_data"), target)
    load(spark, target, url, table, mode, properties)
    return read_jdbc(spark, url, table, properties)
