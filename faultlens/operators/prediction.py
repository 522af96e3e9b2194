"""How likely each fault site is to report the same fault again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import SITE_KEY

HORIZON_DAYS = 90
_WINDOWS = [90, 180, 365, 730]


def _day_features(day: dt.date) -> dict[str, Column]:
    """What a site's tickets up to ``day`` tell: how many there are, how recent, and for how long."""
    known = F.col("fault_time") <= F.lit(day)
    counts = {"all": F.sum(F.when(known, F.col("tickets")))}
    for days in _WINDOWS:
        recent = known & (F.col("fault_time") > F.lit(day - dt.timedelta(days)))
        counts[f"last_{days}"] = F.coalesce(F.sum(F.when(recent, F.col("tickets"))), F.lit(0))
    features = {name: F.log1p(count) for name, count in counts.items()}
    features["frequent"] = F.log1p(counts["last_365"]) * F.log1p(counts["all"])
    features["idle"] = F.log1p(F.datediff(F.lit(day), F.max(F.when(known, F.col("fault_time")))))
    features["age"] = F.log1p(F.datediff(F.lit(day), F.min("fault_time")))
    return features


def site_snapshot(site_days: DataFrame, day: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Every site known on ``day``: num, its features up to that day, and whether it has a ticket soon after.

    ``site_days`` counts tickets per site and day.
    """
    until = day + dt.timedelta(horizon_days)
    later = (F.col("fault_time") > F.lit(day)) & (F.col("fault_time") <= F.lit(until))
    known = F.sum(F.when(F.col("fault_time") <= F.lit(day), F.col("tickets")))
    features = [f.alias(name) for name, f in _day_features(day).items()]
    snapshot = site_days.groupBy(*SITE_KEY).agg(known.alias("num"), *features, F.coalesce(F.bool_or(later), F.lit(False)).alias("repeated"))
    return snapshot.filter(F.col("num") > 0)


def fit_repeat_model(snapshot: DataFrame) -> Column:
    """The estimated probability of ``repeated`` as an expression over a snapshot's features.

    Without a repeated site to learn from it is the smoothed share of repeats.
    """
    names = [c for c in snapshot.columns if c not in (*SITE_KEY, "num", "repeated")]
    seen = snapshot.agg(F.count(F.lit(1)).alias("sites"), F.count_if("repeated").alias("repeats")).first()
    if seen.repeats in (0, seen.sites):
        return F.lit((seen.repeats + 1) / (seen.sites + 2))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(snapshot)
    rows = rows.select("features", F.col("repeated").cast("double").alias("label"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    weighted = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients):
        weighted = weighted + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-weighted))


def predict_repeat_faults(site_days: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per site known on ``cutoff``: num, score and whether it repeated within ``horizon_days`` after.

    The model learns how sites known ``horizon_days`` before the cutoff fared up
    to the cutoff, so later tickets change no score.
    """
    past = site_days.filter(F.col("fault_time") <= F.lit(cutoff))
    score = fit_repeat_model(site_snapshot(past, cutoff - dt.timedelta(horizon_days), horizon_days))
    return site_snapshot(site_days, cutoff, horizon_days).select(*SITE_KEY, "num", score.alias("score"), "repeated")
