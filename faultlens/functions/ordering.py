"""Explicit sort orders, and picking one row per key by such an order.

``keep_first`` reduces each key group to its first row under a sort order that
spells out direction and null placement per column. It is planned as a
``row_number() = 1`` window, which Spark executes with a partial group limit on
each map task before the shuffle: a key holding a large share of all rows
sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort column: ascending or descending, with nulls first or last."""

    column: str | Column
    descending: bool = False
    nulls_last: bool = True

    def as_column(self) -> Column:
        col = F.col(self.column) if isinstance(self.column, str) else self.column
        if self.descending:
            return col.desc_nulls_last() if self.nulls_last else col.desc_nulls_first()
        return col.asc_nulls_last() if self.nulls_last else col.asc_nulls_first()


def asc(*columns: str, nulls_last: bool = True) -> list[Order]:
    return [Order(c, False, nulls_last) for c in columns]


def desc(*columns: str, nulls_last: bool = True) -> list[Order]:
    return [Order(c, True, nulls_last) for c in columns]


def sort_columns(order: Sequence[Order]) -> list[Column]:
    """The order as sort expressions for ``orderBy`` or a window."""
    return [o.as_column() for o in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per distinct ``keys`` (nulls forming their own group): the first under ``order``.

    Rows equal in every ordered column are interchangeable; give a total order
    when the choice must be deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn("_first", F.row_number().over(window)).filter(F.col("_first") == 1).drop("_first")


def order_struct(order: Sequence[Order]) -> Column:
    """A struct whose natural ascending order equals ``order`` (ascending columns only).

    Each column contributes a null flag that places nulls first or last,
    followed by its value. Used where a window cannot run, such as streaming
    aggregations that keep the best row per key with ``min``.
    """
    fields = []
    for i, o in enumerate(order):
        if o.descending:
            raise ValueError("order_struct supports ascending columns only")
        col = F.col(o.column) if isinstance(o.column, str) else o.column
        flag = col.isNull() if o.nulls_last else col.isNotNull()
        fields += [flag.alias(f"n{i}"), col.alias(f"v{i}")]
    return F.struct(*fields)
