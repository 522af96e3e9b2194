"""Daily ticket export files: CRLF-terminated, tab-separated lines.

A delivery is a folder of export files, either flat (the file name is the
export name) or laid out as ``export_file=<name>/`` sub-folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import CRLF, read_text


def read_export_lines(spark: SparkSession, path: str, line_sep: str = CRLF) -> DataFrame:
    """(export_file, line_no, line) for every line of every export file under ``path``.

    A file may be read in several splits. Each line's number is its position
    within its split plus the lines of all earlier splits of the same file;
    only the per-split counts are combined across splits and sent to every
    task, so lines stay where they are read.
    """
    raw = read_text(spark, path, line_sep)
    name = F.col("export_file") if "export_file" in raw.columns else F.col("_metadata.file_name")
    tagged = raw.select(
        name.alias("export_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = tagged.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), ["_path", "_split"])
    line_no = F.col("_offset") + F.col("_seq") - F.col("_first") + 1
    return numbered.select("export_file", line_no.cast("int").alias("line_no"), "line")
