"""Start the streaming jobs and read their current results.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder, and returns the running query. By default it processes
what has arrived and stops (``availableNow``), which suits scheduled runs; pass
``processing_time`` for a continuously running query. Restarting with the
same checkpoint resumes where the previous run committed.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import RAW_COLUMNS, RAW_SCHEMA, SITE_KEY, STAT_KEY, TICKET_SCHEMA
from ..session import settings
from . import changelog, lines, tickets

DEFAULT_LATENESS = "30 days"
COMPACT_EVERY = 50  # micro-batches between compactions of a job's logs

# Keeps a stream's state on disk, with a bounded part in memory, instead of all of it on the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class Output:
    """Where a streaming job keeps its results and its progress."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _start(
    stream: DataFrame,
    mode: str,
    sink,
    out: Output,
    processing_time: str | None,
    logs: list[tuple[str, str, list[str] | None]] = (),
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start ``sink`` per micro-batch; every ``compact_every`` batches compact ``logs``.

    ``logs`` lists (folder, schema, key) per log; key None marks an append-only log.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own. Inferring constraints across the cleansing filters
        # takes longer to plan than a micro-batch takes to run, and prunes nothing.
        df.sparkSession.conf.set("spark.sql.constraintPropagation.enabled", "false")
        # Rows kept for a second use lie in as many parts as their size asks for, not one per shuffle partition.
        df.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        sink(df, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            for path, ddl, key in logs:
                changelog.compact(df.sparkSession, path, ddl, batch_id, key)

    writer = stream.writeStream.outputMode(mode).foreachBatch(run).option("checkpointLocation", out.checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _write_to(log: str, df: DataFrame, batch_id: int) -> None:
    changelog.write_version(df, log, batch_id)


_RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
_TICKET_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKET_SCHEMA.fields)


# First arrivals.


def start_first_arrivals(
    landed: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    log = out.path("first_arrivals")
    changes = tickets.first_arrival_changes(landed)
    sink = functools.partial(_write_to, log)
    # Every ticket ever seen stays in the state.
    with settings(landed.sparkSession, STATE_ON_DISK):
        return _start(changes, "update", sink, out, processing_time, [(log, _RAW_DDL, ["fault_id"])], compact_every)


def first_arrivals(spark: SparkSession, out: Output) -> DataFrame:
    return changelog.current(spark, out.path("first_arrivals"), _RAW_DDL, ["fault_id"]).select(*RAW_COLUMNS)


# Clean-ticket trend, sites and statistics.

_TREND_DDL = "province string, fault_time string, count bigint"
_TREND_KEY = ["province", "fault_time"]


def _trend_batch(staged: DataFrame, batch_id: int, out: Output) -> None:
    def consume(signed: DataFrame) -> None:
        delta = tickets.monthly_trend_changes(signed)
        tickets.add_to_counts(delta, batch_id, out.path("monthly_trend"), _TREND_KEY, _TREND_DDL, "count")

    tickets.apply_survivor_changes(staged, batch_id, out.path("survivors"), consume)


def _survivor_log(out: Output) -> tuple[str, str, list[str]]:
    return (out.path("survivors"), tickets.SURVIVORS_DDL, ["fault_id"])


def start_monthly_trend(
    landed: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    staged = tickets.stage_landed(landed)
    logs = [_survivor_log(out), (out.path("monthly_trend"), _TREND_DDL, _TREND_KEY)]
    return _start(staged, "append", lambda df, b: _trend_batch(df, b, out), out, processing_time, logs, compact_every)


def monthly_trend(spark: SparkSession, out: Output) -> DataFrame:
    return changelog.current(spark, out.path("monthly_trend"), _TREND_DDL, _TREND_KEY).filter(F.col("count") > 0)


def _sites_batch(staged: DataFrame, batch_id: int, out: Output, with_statistics: bool) -> None:
    def consume(signed: DataFrame) -> None:
        delta = tickets.site_count_changes(signed)
        sites_log = out.path("fault_sites")
        counts = tickets.add_to_counts(delta, batch_id, sites_log, SITE_KEY, tickets.SITE_DDL, "num")
        if with_statistics:
            tickets.refresh_statistics(counts, batch_id, sites_log, out.path("statistics"))

    tickets.apply_survivor_changes(staged, batch_id, out.path("survivors"), consume)


def _sites_log(out: Output) -> tuple[str, str, list[str]]:
    return (out.path("fault_sites"), tickets.SITE_DDL, SITE_KEY)


def start_fault_sites(
    landed: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    staged = tickets.stage_landed(landed)
    logs = [_survivor_log(out), _sites_log(out)]
    sink = functools.partial(_sites_batch, out=out, with_statistics=False)
    return _start(staged, "append", sink, out, processing_time, logs, compact_every)


def fault_sites(spark: SparkSession, out: Output) -> DataFrame:
    return changelog.current(spark, out.path("fault_sites"), tickets.SITE_DDL, SITE_KEY).filter(F.col("num") > 0)


def start_fault_statistics(
    landed: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    staged = tickets.stage_landed(landed)
    logs = [_survivor_log(out), _sites_log(out), (out.path("statistics"), tickets.STAT_DDL, STAT_KEY)]
    sink = functools.partial(_sites_batch, out=out, with_statistics=True)
    return _start(staged, "append", sink, out, processing_time, logs, compact_every)


def fault_statistics(spark: SparkSession, out: Output) -> DataFrame:
    return changelog.current(spark, out.path("statistics"), tickets.STAT_DDL, STAT_KEY).filter(
        F.col("fault_address_num") > 0
    )


# Repeat alerts.


def start_repeat_alerts(
    landed: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    from ..operators import cleanse

    seen, counts, alerts = out.path("seen"), out.path("site_counts"), out.path("alerts")
    staged = cleanse.require_fields(cleanse.stage_strings(landed.select(*RAW_COLUMNS)))
    rows = cleanse.filter_field_lengths(cleanse.filter_access_method(cleanse.fill_defaults(staged)))
    logs = [(seen, "fault_id string", None), (counts, tickets.SITE_DDL, SITE_KEY), (alerts, _ALERT_DDL, None)]
    return _start(
        rows,
        "append",
        lambda df, b: tickets.alert_step(df, b, seen, counts, alerts),
        out,
        processing_time,
        logs,
        compact_every,
    )


_ALERT_DDL = ", ".join(f"{c} string" for c in SITE_KEY) + ", fault_id string, alert_at timestamp"


def repeat_alerts(spark: SparkSession, out: Output) -> DataFrame:
    return changelog.versions(spark, out.path("alerts"), _ALERT_DDL).drop("batch_id")


# Bursts.


def start_fault_bursts(
    landed: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    log = out.path("fault_bursts")
    bursts = tickets.fault_bursts(landed)
    sink = functools.partial(_write_to, log)
    return _start(bursts, "append", sink, out, processing_time, [(log, tickets.BURST_DDL, None)], compact_every)


def fault_bursts(spark: SparkSession, out: Output) -> DataFrame:
    """The bursts that have ended so far."""
    return changelog.versions(spark, out.path("fault_bursts"), tickets.BURST_DDL).drop("batch_id")


# Daily counts with a lateness allowance.


def daily_counts(landed: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Tickets per fault day; a day closes once the stream's fault days run ``lateness`` past it.

    Rows arriving for a closed day are dropped. In append mode each day is
    emitted once, when it closes.
    """
    days = landed.filter(F.col("fault_time").isNotNull()).select(
        F.col("fault_time").cast("timestamp").alias("fault_day")
    )
    counted = days.withWatermark("fault_day", lateness).groupBy("fault_day").agg(F.count(F.lit(1)).alias("tickets"))
    return counted.select(F.to_date("fault_day").alias("fault_day"), "tickets")


def start_daily_counts(
    landed: DataFrame,
    out: Output,
    lateness: str = DEFAULT_LATENESS,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    log = out.path("daily_counts")
    return _start(
        daily_counts(landed, lateness),
        "append",
        functools.partial(_write_to, log),
        out,
        processing_time,
        [(log, "fault_day date, tickets bigint", None)],
        compact_every,
    )


def closed_daily_counts(spark: SparkSession, out: Output) -> DataFrame:
    return changelog.versions(spark, out.path("daily_counts"), "fault_day date, tickets bigint").drop("batch_id")


# Export lines.


def start_line_ingest(
    line_stream: DataFrame, out: Output, processing_time: str | None = None, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    landed, quarantine = out.path("landed"), out.path("quarantine")
    return _start(
        line_stream,
        "append",
        lambda df, b: lines.land_lines(df, b, landed, quarantine),
        out,
        processing_time,
        [(landed, _TICKET_DDL, None)],
        compact_every,
    )


def ingested_raw(spark: SparkSession, out: Output) -> DataFrame:
    return lines.raw_table(spark, out.path("landed"))


def quarantined(spark: SparkSession, out: Output, schema: str) -> DataFrame:
    return lines.quarantine_table(spark, out.path("quarantine"), schema)
