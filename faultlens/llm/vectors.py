"""Choosing the vectors of a table that can be computed with."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has a finite number in every dimension, and how many dimensions there are.

    The longest such vector sets the dimensions; shorter ones lack some, so they are left out too.
    """
    finite = F.forall(column, lambda x: F.abs(x.cast("double")) <= sys.float_info.max)
    usable = rows.filter(finite)
    dims = usable.agg(F.max(F.size(column))).first()[0] or 0
    return usable.filter(F.size(column) == dims), dims
