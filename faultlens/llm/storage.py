"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_folder


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then read the same rows however often they run, and a lost
    executor costs a re-read instead of a recomputation of everything before.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
