"""Streaming ingest of export lines: validate, parse, quarantine, land per micro-batch.

Each micro-batch lands its valid lines as typed tickets and its invalid lines
with their reason, both under ``batch_id=<n>``. The raw ticket table is the
landed tickets reduced to one row per fault_id by the raw dedup rule, over
everything ever landed, so it does not depend on batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleanse, ingest
from ..schema import TICKET_COLUMNS, TICKET_SCHEMA
from ..session import few_listing_tasks
from ..sources.text import CRLF
from . import changelog

# By default a file stream skips files a week older than the newest one; late exports count like any other.
KEEP_ALL_FILES = "36500d"


def export_file_stream(
    spark: SparkSession, path: str, line_sep: str = CRLF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of export files as they appear under ``path``: (export_file, line).

    Every file is read once; the query's checkpoint records which files are
    committed, so a restart skips them and a file seen again under the same
    name is not read twice.
    """
    reader = spark.readStream.option("lineSep", line_sep).option("maxFileAge", KEEP_ALL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    with few_listing_tasks(spark):
        raw = reader.text(path)
    if "export_file" in raw.columns:
        name = F.col("export_file")
    else:
        name = F.coalesce(
            F.nullif(F.regexp_extract(F.col("_metadata.file_path"), r"export_file=([^/]+)/[^/]*$", 1), F.lit("")),
            F.col("_metadata.file_name"),
        )
    return raw.select(name.alias("export_file"), F.col("value").alias("line"))


def land_lines(lines: DataFrame, batch_id: int, landed_log: str, quarantine_log: str) -> None:
    """foreachBatch step: land valid lines as tickets and invalid ones with their reason."""
    provenance = [c for c in lines.columns if c != "line"]
    tagged = ingest.classify_lines(lines).persist()
    try:
        changelog.write_version(tagged.filter(F.col("reason").isNotNull()), quarantine_log, batch_id)
        valid = tagged.filter(F.col("reason").isNull()).drop("reason")
        parsed = ingest.parse_tickets(valid, keep=provenance, strict=False)
        changelog.write_version(parsed, landed_log, batch_id)
    finally:
        tagged.unpersist()


def raw_table(spark: SparkSession, landed_log: str) -> DataFrame:
    """One ticket per fault_id over every line landed so far."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKET_SCHEMA.fields)
    landed = changelog.versions(spark, landed_log, schema).select(*TICKET_COLUMNS)
    return cleanse.dedup_tickets(landed).select(*TICKET_COLUMNS)


def quarantine_table(spark: SparkSession, quarantine_log: str, schema: str) -> DataFrame:
    """Every quarantined line so far."""
    return changelog.versions(spark, quarantine_log, schema).drop("batch_id")
