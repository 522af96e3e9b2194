"""JSON documents and JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(
    spark: SparkSession, path: str, multi_line: bool = True, schema: T.StructType | str | None = None
) -> DataFrame:
    """Rows of JSON files under ``path``.

    With ``multi_line`` each file is one document, an object or an array of
    objects (one row per object). Without it each line is one object, which is
    the layout ``write_json`` produces.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines to a folder that must not exist."""
    df.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd").json(path)
