"""Export files that are delivered again: the newest delivery of each file counts.

A delivery is a folder of export files. Its lines are parsed once and kept. A
manifest says which files each delivery held, so that a file's newest delivery
replaces all its earlier lines. Only tickets named on replaced or new lines are
chosen anew; all others are carried over from the raw table before.

The work folder holds the tables ``landed``, ``quarantine``, ``raw`` and
``manifest``, each with one sub-folder per delivery. The manifest is written
last: an interrupted delivery doesn't count, and applying it again overwrites
what it left. Sub-folders of ``raw`` older than the newest are no longer read.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleanse, ingest
from ..operators.relational import spread
from ..schema import TICKET_COLUMNS, TICKET_SCHEMA
from ..sources.exports import read_export_lines
from .tables import written

_TICKETS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKET_SCHEMA.fields)
_SCHEMAS = {
    "landed": f"export_file string, {_TICKETS}",
    "quarantine": "export_file string, line_no int, line string, reason string",
    "raw": _TICKETS,
    "manifest": "export_file string",
}


def _folder(work_dir: str, table: str, number: int | str) -> str:
    return f"{work_dir.rstrip('/')}/{table}/delivery={number}"


def _read(spark: SparkSession, work_dir: str, table: str, numbers: list[int]) -> DataFrame:
    """The table's rows from some deliveries, with the delivery's number."""
    schema = f"{_SCHEMAS[table]}, delivery int"
    if not numbers:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{work_dir.rstrip('/')}/{table}")
    return reader.parquet(*[_folder(work_dir, table, n) for n in numbers])


def applied_deliveries(spark: SparkSession, work_dir: str) -> list[int]:
    """The numbers of the deliveries applied completely, oldest first."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_folder(work_dir, 'manifest', '*')}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def _newest(manifest: DataFrame) -> DataFrame:
    """(export_file, delivery): the delivery that counts for each file."""
    return manifest.groupBy("export_file").agg(F.max("delivery").alias("delivery"))


def _delivered_files(spark: SparkSession, exports_path: str) -> DataFrame:
    """The names of the export files in a folder, also of empty ones, which no reader gives a row for."""
    names = set()
    for path in spark.read.text(exports_path).inputFiles():
        *_, folder, name = unquote(path).split("/")
        names.add(unquote(folder.removeprefix("export_file=")) if folder.startswith("export_file=") else name)
    return spark.createDataFrame([(name,) for name in sorted(names)], _SCHEMAS["manifest"])


def _named(tickets: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Tickets whose id, null included, is among ``ids`` (how="left_semi") or not (how="left_anti")."""
    return tickets.join(ids, tickets.fault_id.eqNullSafe(ids.touched_id), how)


def apply_delivery(spark: SparkSession, exports_path: str, work_dir: str) -> DataFrame:
    """Apply one delivery to the raw ticket table and return the table.

    The table is one row per fault_id over the lines that count, chosen as in
    ``dedup_tickets``. Lines that a file's newest delivery lacks are withdrawn.
    Applying the same files once more changes nothing.
    """
    earlier = applied_deliveries(spark, work_dir)
    number = earlier[-1] + 1 if earlier else 1

    lines = written(ingest.classify_lines(spread(read_export_lines(spark, exports_path))), "classified-lines")
    rejected = lines.filter(F.col("reason").isNotNull())
    rejected.write.mode("overwrite").parquet(_folder(work_dir, "quarantine", number))
    parsed = ingest.parse_tickets(lines.filter(F.col("reason").isNull()), keep=["export_file"], strict=False)
    parsed.write.mode("overwrite").parquet(_folder(work_dir, "landed", number))

    files = written(_delivered_files(spark, exports_path), "delivered-files")
    before = _newest(_read(spark, work_dir, "manifest", earlier))
    replaced = before.join(files, "export_file", "left_semi")
    now = before.join(files, "export_file", "left_anti").unionByName(files.withColumn("delivery", F.lit(number)))

    source = ["export_file", "delivery"]
    withdrawn = _read(spark, work_dir, "landed", earlier).join(replaced, source, "left_semi")
    arrived = _read(spark, work_dir, "landed", [number])
    ids = withdrawn.select("fault_id").union(arrived.select("fault_id")).distinct()
    ids = written(ids.withColumnRenamed("fault_id", "touched_id"), "touched-tickets")
    counting = _read(spark, work_dir, "landed", [*earlier, number]).join(now, source, "left_semi")
    chosen = cleanse.dedup_tickets(_named(counting.select(*TICKET_COLUMNS), ids, "left_semi"))
    kept = _named(_read(spark, work_dir, "raw", earlier[-1:]).select(*TICKET_COLUMNS), ids, "left_anti")
    kept.unionByName(chosen).write.mode("overwrite").parquet(_folder(work_dir, "raw", number))

    files.write.mode("overwrite").parquet(_folder(work_dir, "manifest", number))
    return raw_tickets(spark, work_dir)


def raw_tickets(spark: SparkSession, work_dir: str) -> DataFrame:
    """The raw ticket table after the newest delivery."""
    return _read(spark, work_dir, "raw", applied_deliveries(spark, work_dir)[-1:]).select(*TICKET_COLUMNS)


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """(export_file, line_no, line, reason) of the invalid lines that count."""
    numbers = applied_deliveries(spark, work_dir)
    counting = _newest(_read(spark, work_dir, "manifest", numbers))
    return _read(spark, work_dir, "quarantine", numbers).join(counting, ["export_file", "delivery"], "left_semi").drop("delivery")
