"""Sequences of faults that many premises go through."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import UNKNOWN_ADDRESS
from .recurrence import PREMISES

MIN_SHARE = 0.02
_ANY_LENGTH = 2**31 - 1


def premises_histories(tickets: DataFrame) -> DataFrame:
    """``sequence`` per premises with tickets on at least two days: the set of faults of each day, in order."""
    days = tickets.filter(F.col("detail") != UNKNOWN_ADDRESS).groupBy(*PREMISES, "fault_time").agg(F.collect_set("fault").alias("faults"))
    histories = days.groupBy(*PREMISES).agg(F.sort_array(F.collect_list(F.struct("fault_time", "faults"))).alias("days"))
    return histories.filter(F.size("days") > 1).select(F.col("days.faults").alias("sequence"))


def fault_sequences(histories: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or more faults, each on a later day, found at ``min_share`` or more of the premises.

    ``histories`` is stored and read several times. Columns: faults, premises, share.
    """
    total = histories.count()
    least = max(1, math.ceil(min_share * total - 1e-9))
    # Half a premises less than needed, so that rounding can't raise the bound.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(1, total), maxPatternLength=_ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda day: F.size(day) == 1)
    return found.filter(single & (F.size("sequence") > 1)).select(
        F.flatten("sequence").alias("faults"), F.col("freq").alias("premises"), (F.col("freq") / max(1, total)).alias("share")
    )
