"""Scheduled jobs: ingest export files, load the fault tables, publish the reports.

Each stage table is written once (Parquet, under a stage folder) and every
later step reads it back, so no plan is recomputed and a failed step restarts
from the last written table. Published tables go to a ``TableStore``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import resolve_as_of
from ..operators import cleanse, history, ingest, measures, reports
from ..operators.relational import spread
from ..schema import SITE_KEY, TICKET_COLUMNS
from ..session import few_listing_tasks, work_folder
from ..sources.csv import write_csv
from ..sources.exports import read_export_lines
from ..sources.store import FolderStore, TableStore
from .tables import read_table

# Serving table of each dashboard report, in publishing order.
REPORT_TABLES = [
    "city_sum",
    "address_sum",
    "fault",
    "fault_type",
    "acs_way",
    "fault_address_contrast",
    "again_address_contrast",
    "fault_num_contrast",
    "again_num_contrast",
    "portrait",
    "risk",
    "stream",
]


@dataclass
class StageTables:
    """Folder holding the stage tables of one run."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return df.sparkSession.read.parquet(self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def _stage(spark: SparkSession, stage_dir: str | None, name: str) -> StageTables:
    return StageTables(stage_dir or work_folder(spark, name))


def _stage_fault_tables(stage: StageTables, clean: DataFrame, stamp: dt.datetime) -> None:
    """Write the clean tickets, then the sites from them, then the statistics from the sites."""
    source = stage.write(clean, "source")
    sites = stage.write(measures.fault_sites(source, stamp), "fault_data")
    stage.write(measures.fault_statistics(sites.select(*SITE_KEY, "num"), stamp), "statistics")


def ingest_exports(
    spark: SparkSession,
    exports_path: str,
    raw_path: str,
    quarantine_path: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Export files to the raw ticket table, one row per fault_id.

    Strict (the default) fails the job, writing nothing, on the first invalid
    line. Otherwise invalid lines go to ``quarantine_path`` with their reason
    and the valid ones are parsed.
    """
    lines = spread(read_export_lines(spark, exports_path))
    if strict:
        parsed = ingest.parse_tickets(lines, strict=True)
    else:
        if quarantine_path is None:
            raise ValueError("permissive ingest needs a quarantine_path")
        # Validate every line once; both outputs are then split from the classified lines.
        classified_path = work_folder(spark, "classified-lines")
        ingest.classify_lines(lines).write.parquet(classified_path)
        classified = spark.read.parquet(classified_path)
        classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
        valid = classified.filter(F.col("reason").isNull()).drop("reason")
        parsed = ingest.parse_tickets(valid, strict=False)
    cleanse.dedup_tickets(parsed).select(*TICKET_COLUMNS).write.mode("overwrite").parquet(raw_path)
    return spark.read.parquet(raw_path)


def load_fault_tables(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    as_of: dt.datetime | str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Daily load: cleanse the batch, count sites, compute statistics, publish.

    Appends the clean tickets to ``source_data`` (no dedup against it, so a
    re-run appends the batch again) and replaces ``fault_data`` and
    ``statistics``, which cover this batch only. Returns the published
    statistics as read back from the store.
    """
    stamp = resolve_as_of(spark, as_of)
    stage = _stage(spark, stage_dir, "load")
    _stage_fault_tables(stage, cleanse.cleanse_tickets(raw), stamp)
    store.write(stage.read(spark, "source"), "source_data", "append")
    store.write(stage.read(spark, "fault_data"), "fault_data", "overwrite")
    store.write(stage.read(spark, "statistics"), "statistics", "overwrite")
    return store.read(spark, "statistics")


def upsert_published_tickets(
    spark: SparkSession, raw: DataFrame, store: TableStore, stage_dir: str | None = None
) -> DataFrame:
    """Replace the published ``source_data`` by its merge with the cleansed batch: one row per fault_id.

    The merged rows are staged before the published table is overwritten, so a
    run that fails in between can be completed from the stage folder. Running
    the same batch again changes nothing.
    """
    stage = _stage(spark, stage_dir, "upsert")
    merged = history.upsert_tickets(cleanse.cleanse_tickets(raw), store.read(spark, "source_data"))
    store.write(stage.write(merged, "source_data"), "source_data", "overwrite")
    return store.read(spark, "source_data")


def upsert_source_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw batch merged into a fresh folder store that holds the published clean tickets."""
    root = work_folder(spark, "upsert")
    store = FolderStore(f"{root}/serving")
    store.write(read_table(spark, tables_dir, "source_data"), "source_data", "overwrite")
    return upsert_published_tickets(spark, read_table(spark, tables_dir, "raw_tickets"), store, f"{root}/stage")


def compute_reports(source: DataFrame, sites: DataFrame, statistics: DataFrame) -> dict[str, DataFrame]:
    """The twelve dashboard reports, by serving table name."""
    return {
        "city_sum": reports.city_fault_totals(statistics),
        "address_sum": reports.city_site_totals(statistics),
        "fault": reports.top_faults(sites),
        "fault_type": reports.fault_type_totals(sites),
        "acs_way": reports.top_access_methods(statistics),
        "fault_address_contrast": reports.province_sites(statistics),
        "again_address_contrast": reports.province_repeat_sites(statistics),
        "fault_num_contrast": reports.province_faults(statistics),
        "again_num_contrast": reports.province_repeat_faults(statistics),
        "portrait": reports.user_portrait(source),
        "risk": reports.risk_tiers(sites),
        "stream": reports.monthly_trend(source),
    }


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_reports(
    spark: SparkSession, stage: StageTables, store: TableStore, report_dir: str
) -> list[tuple[str, int]]:
    """Write each report as a CSV folder with a header and replace its serving table.

    Reads the stage tables ``source``, ``fault_data`` and ``statistics``. Each
    report is computed once into the stage folder; the CSV copy and the serving
    table are written from there. Returns (table name, rows written) per report.
    """
    computed = compute_reports(
        stage.read(spark, "source"), stage.read(spark, "fault_data"), stage.read(spark, "statistics")
    )
    counts = []
    for name in REPORT_TABLES:
        written = stage.write(computed[name], f"report_{name}")
        write_csv(written, f"{report_dir.rstrip('/')}/{name}")
        store.write(written, name, "overwrite")
        counts.append((name, written.count()))
    return counts


def publish_reports_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Stage tables from the raw batch, then the twelve reports into a fresh folder store."""
    root = work_folder(spark, "reports")
    stage = StageTables(f"{root}/stage")
    stamp = resolve_as_of(spark, as_of)
    _stage_fault_tables(stage, cleanse.cleanse_tickets(read_table(spark, tables_dir, "raw_tickets")), stamp)
    counts = publish_reports(spark, stage, FolderStore(f"{root}/serving"), f"{root}/csv")
    return _counts(spark, counts)


def load_fault_tables_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """The daily load over the raw batch, published to a fresh folder store."""
    root = work_folder(spark, "load")
    store = FolderStore(f"{root}/serving")
    raw = read_table(spark, tables_dir, "raw_tickets")
    return load_fault_tables(spark, raw, store, as_of, f"{root}/stage")


def refresh_fault_reports(
    spark: SparkSession,
    exports_path: str,
    store: TableStore,
    work_dir: str,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """End to end: ingest export files (quarantining bad lines), load, publish all reports.

    One load time for the whole run. Returns (table_name, row_count) for every
    table the run wrote.
    """
    stamp = resolve_as_of(spark, as_of)
    work = work_dir.rstrip("/")
    raw = ingest_exports(spark, exports_path, f"{work}/raw", f"{work}/quarantine", strict=False)
    stage = StageTables(f"{work}/stage")
    load_fault_tables(spark, raw, store, stamp, stage.root)
    counts = [
        ("raw", raw.count()),
        ("source_data", stage.read(spark, "source").count()),
        ("fault_data", stage.read(spark, "fault_data").count()),
        ("statistics", stage.read(spark, "statistics").count()),
    ]
    counts += publish_reports(spark, stage, store, f"{work}/csv")
    return _counts(spark, counts)


def ingest_exports_incrementally(
    spark: SparkSession, exports_path: str, work_dir: str, files_per_batch: int = 100
) -> DataFrame:
    """Ingest the export files that arrived since the last run, then rewrite the raw table.

    Progress lives in ``work_dir``: the streaming checkpoint records committed
    files, so a run stopped part-way resumes without losing or doubling lines,
    and a file seen before under the same path is not read again. The raw table
    is one row per fault_id over every line ever landed (dedup rule of
    ``dedup_tickets``); invalid lines accumulate in the quarantine log.
    """
    from ..streaming import jobs as stream_jobs
    from ..streaming.lines import export_file_stream

    out = stream_jobs.Output(work_dir)
    stream = export_file_stream(spark, exports_path, max_files_per_trigger=files_per_batch)
    # The stream lists its folder by the session's settings of the moment, so they hold until it ends.
    with few_listing_tasks(spark):
        stream_jobs.start_line_ingest(stream, out).awaitTermination()
    raw_path = out.path("raw")
    stream_jobs.ingested_raw(spark, out).write.mode("overwrite").parquet(raw_path)
    return spark.read.parquet(raw_path)
