"""Months in which a province's ticket level changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TIE = 1e-9


def best_cuts(counts: np.ndarray, penalty_factor: float = 3.0) -> list[int]:
    """Where to cut a series into runs so that squared distances to the runs' means plus a price per cut are least.

    The price is ``penalty_factor`` * v * ln(n), v being half the mean squared
    difference between neighbours. Of equally good segmentations the one with
    fewer cuts counts, then the one with the earlier first cut that differs.
    """
    n = len(counts)
    if n < 2:
        return []
    values = counts - counts.mean()
    price = penalty_factor * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    start, stop = np.triu_indices(n + 1, 1)
    run = np.full((n + 1, n + 1), np.inf)
    run[start, stop] = np.maximum(0, squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start))
    # rest[k][i]: the least cost of the months from i on with exactly k more cuts.
    rest = [run[:, n]]
    while len(rest) < n:
        rest.append(price + np.min(run[:, :n] + rest[-1][:n], axis=1))
        if len(rest) * price > rest[0][0]:  # more cuts cost more than none
            break
    least = min(r[0] for r in rest)
    allowed = least + _TIE * abs(least)
    left = next(k for k, r in enumerate(rest) if r[0] <= allowed)
    cuts, at, spent = [], 0, 0.0
    for k in range(left, 0, -1):
        total = spent + run[at, :n] + price + rest[k - 1][:n]
        cut = int(np.argmax(total <= max(allowed, total.min())))
        spent += run[at, cut] + price
        cuts.append(cut)
        at = cut
    return cuts


def trend_breaks(trend: DataFrame, first_month: str) -> DataFrame:
    """One row per cut of a province's monthly counts (province, fault_time as yyyy-MM, count).

    Months without tickets count 0, from ``first_month`` to the latest of any
    province. before and after are the mean counts of the runs on either side.
    """
    last = trend.agg(F.max("fault_time").alias("_last"))  # one row

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.period_range(first_month, months["_last"].iloc[0], freq="M").astype(str)
        counts = months.set_index("fault_time")["count"].reindex(calendar, fill_value=0).to_numpy(float)
        edges = [0, *best_cuts(counts), len(counts)]
        means = [float(counts[a:b].mean()) for a, b in zip(edges, edges[1:])]
        rows = [(months["province"].iloc[0], calendar[c], a, b) for c, a, b in zip(edges[1:-1], means, means[1:])]
        return pd.DataFrame(rows, columns=["province", "month", "before", "after"])

    # A province has one row per month.
    dated = trend.join(F.broadcast(last))
    return dated.groupBy("province").applyInPandas(cut, "province string, month string, before double, after double")
