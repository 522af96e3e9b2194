"""Numbering, top-k, stacking and the equi-joins that combine measure tables.

``number_rows`` gives every row of a table of any size its position 1..n in a
total order, without gaps, without sending the table through one task: the
table is range-partitioned and sorted by Spark, materialised once in the
session's checkpoint folder (so both passes below see the same partitions and
a lost executor cannot reshuffle them), and each row's number is its position
inside its partition plus the row count of all earlier partitions. Only one
count per partition travels to the offset table, whose size is bounded by the
partition count.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import Order, sort_columns
from ..session import ensure_checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Order], id_col: str = "row_id") -> DataFrame:
    """Append ``id_col`` = position 1..n of each row under ``order`` over the whole table.

    Rows equal in every ordered column take consecutive numbers in an
    unspecified order; pass a total order when numbers must be reproducible.
    Long runs of equal rows are spread over several partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = df.columns
    # A unique last sort key lets range partitioning split runs of equal rows over several
    # tasks; equal rows are interchangeable, so which copy comes first does not matter.
    salted = df.withColumn("_tie", F.monotonically_increasing_id())
    staged = salted.orderBy(*sort_columns(order), F.col("_tie")).drop("_tie").checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = staged.select(
        "*",
        pid.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _PARTITION_BITS)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + F.col("_pos") + 1).alias(id_col)
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    Per-row text work (trimming, parsing, regular expressions) runs where the
    rows are; a small input stored as one row group would otherwise keep a
    single core busy. Inputs that already arrive in enough splits, as any large
    table does, are returned unchanged, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def top_k(df: DataFrame, order: Sequence[Order], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (all if fewer), ranked 1..k.

    Planned as a per-partition top-k followed by a merge of at most k rows per
    partition, so only k rows ever meet in one task.
    """
    cols = sort_columns(order)
    top = df.orderBy(*cols).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("long"))


def union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of tables whose columns match by name, in any order."""
    return functools.reduce(DataFrame.unionByName, parts)


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach ``right``'s columns to every ``left`` row; null where no key matches."""
    return left.join(right, list(keys), "left")


def inner_join_fill_zero(
    left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Keep groups present on both sides, then replace null measures with 0."""
    return left.join(right, list(keys), "inner").fillna(0, subset=list(measures))
