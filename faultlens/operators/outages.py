"""Network outages: days on which unusually many customers of a city report faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 28
MIN_ACCOUNTS = 3
DEVIATIONS = 3

_CITY = ["province", "city"]


def unusual_days(
    tickets: DataFrame, baseline_days: int = BASELINE_DAYS, min_accounts: int = MIN_ACCOUNTS, deviations: int = DEVIATIONS
) -> DataFrame:
    """(province, city, fault_time) of the days with many more reporting customers than before.

    With m the mean over the ``baseline_days`` before, days without tickets
    counting 0, a day is unusual if its customers exceed m + ``deviations`` *
    sqrt(m). As m is a sum over the days, both sides are compared as whole numbers.
    """
    accounts = tickets.groupBy(*_CITY, "fault_time").agg(F.count_distinct("user_id").alias("_n"))
    first = tickets.agg(F.date_add(F.min("fault_time"), baseline_days).alias("_known_from"))  # one row
    before = Window.partitionBy(*_CITY).orderBy(F.unix_date("fault_time")).rangeBetween(-baseline_days, -1)
    above = baseline_days * F.col("_n") - F.coalesce(F.sum("_n").over(before), F.lit(0))
    days = accounts.select(*_CITY, "fault_time", "_n", above.alias("_above"))
    usual_sum = baseline_days * F.col("_n") - F.col("_above")
    return (
        days.filter(F.col("_n") >= min_accounts)
        .filter((F.col("_above") > 0) & (F.col("_above") * F.col("_above") > deviations**2 * baseline_days * usual_sum))
        .join(F.broadcast(first), F.col("fault_time") >= F.col("_known_from"))
        .select(*_CITY, "fault_time")
    )


def detect_outages(tickets: DataFrame, **rules: int) -> DataFrame:
    """One row per longest run of consecutive unusual days in a city (see ``unusual_days``).

    accounts and tickets count over the whole run; main_fault has the most
    tickets, on a tie the smaller name.
    """
    in_city = Window.partitionBy(*_CITY).orderBy("fault_time")
    days = unusual_days(tickets, **rules)
    # Consecutive days less their position in the city's list give the same day.
    days = days.withColumn("_run", F.date_sub("fault_time", F.row_number().over(in_city)))
    run = [*_CITY, "_run"]
    reports = tickets.join(days, [*_CITY, "fault_time"]).groupBy(*run, "fault", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fault_time").alias("_first"), F.max("fault_time").alias("_last")
    )
    accounts = reports.groupBy(*run).agg(F.count_distinct("user_id").alias("accounts"))
    faults = reports.groupBy(*run, "fault").agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    outages = faults.groupBy(*run).agg(
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
        F.sum("_n").alias("tickets"),
        F.min(F.struct(-F.col("_n"), F.col("fault")))["fault"].alias("main_fault"),
    )
    return outages.join(accounts, run).select(*_CITY, "first_day", "last_day", "accounts", "tickets", "main_fault")
