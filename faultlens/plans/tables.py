"""Access to the input tables of a job by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new table in the shared work folder and read back."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
