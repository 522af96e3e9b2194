"""Where published tables live: a folder of Parquet tables or a JDBC database.

Both stores share one interface, so jobs publish the same way to a data lake
folder in development and to the serving database in production.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .jdbc import read_jdbc, write_jdbc


class TableStore:
    def write(self, df: DataFrame, table: str, mode: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class FolderStore(TableStore):
    """Tables as Parquet folders under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.mode(mode).parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass
class JdbcStore(TableStore):
    """Tables in a relational database; overwrite truncates, keeping table definitions."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        write_jdbc(df, self.url, table, mode, self.properties)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_jdbc(spark, self.url, table, self.properties)
