"""WARC archives of web pages: written with deduplicated payloads, read in parallel.

Writing. Of several pages with the same payload one is stored in full and the
others refer to it. Records are plain text, so Spark's text writer stores them
with its commit protocol; the two line breaks that end a record are its separator.

Reading. A large archive is read in splits, but the text that starts a record
may also occur inside a payload, and no split can tell by itself. So every
occurrence is a candidate: tasks emit its offset and, from its length field, the
offset of the record after it. Runs of candidates that follow each other without
a gap are joined into one step, and pointer jumping over these steps from the
start of each file finds the true records in a logarithmic number of rounds.
Candidates that are never reached are payload text and go back into their record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

MIN_SHARED_BYTES = 1_000
RECORD_END = "\r\n\r\n"
MAGIC = "WARC/1.1\r\n"
# Where archives are cut for reading: a line of its own, so no header field can hold it. Its first
# character does not recur in it, as Hadoop's line reader misses a separator that starts inside a
# false start of another one when its buffer ends there. The line's last character starts the next piece.
_CUT = "\nWARC/1.1\r"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)\r?$", re.M)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_shared_bytes: int = MIN_SHARED_BYTES,
) -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    Of the pages that share a payload of at least ``min_shared_bytes`` bytes the
    one with the largest id is a response and the others revisit it. All other
    pages are responses. A null page has an empty payload; a null id gives an
    empty record name. Copies of the response's own row are responses too.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"),
    )
    shared = (
        rows.filter(F.col("size") >= min_shared_bytes)
        .groupBy(F.unhex("digest").alias("key"))
        .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select("key", "original")
    )
    # As a stored table its size is known: Spark sends it to every task if it is
    # small, which spares shuffling the payloads, and joins by shuffle otherwise.
    shared = stored(shared, "warc-shared-payloads")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))

    def lines(*fields: tuple[str, Column | str]) -> Column:
        """``name: value`` lines without those whose value is null, and the empty line after them."""
        texts = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields]
        return F.concat(F.concat_ws("\r\n", *texts), F.lit(RECORD_END))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string")))
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    header = lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    records = rows.join(shared, F.unhex("digest") == F.col("key"), "left").withColumn("block", block)
    records.select(F.concat(F.lit(MAGIC), header, F.col("block")).alias("value")).write.option("lineSep", RECORD_END).text(path)


def _fields(segment: bytes) -> tuple[dict[bytes, bytes], int]:
    """Header fields (names in lower case) and header length; no fields if the header does not end."""
    end = segment.find(b"\r\n\r\n")
    if end < 0:
        return {}, 0
    return {name.lower(): value.strip() for name, value in _FIELD.findall(segment[:end])}, end + 4


def _length(fields: dict[bytes, bytes]) -> int | None:
    value = fields.get(b"content-length", b"")
    return int(value) if value.isdigit() and len(value) < 16 else None


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The pieces between record starts, true or not, with their place in their split.

    file, split (its first byte), at (bytes before the piece within the split),
    size (with the separator), step (bytes to the next record, null if the piece
    is no record) and the piece itself.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at = None, 0
        for batch in batches:
            files, splits, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()
            rows = []
            for i, text in enumerate(texts):
                if place != (files[i], splits[i]):
                    place, at = (files[i], splits[i]), 0
                size, start = len(text) + len(_CUT), MAGIC if splits[i] == 0 and at == 0 else "\n"
                fields, header = _fields(text) if text.startswith(start.encode()) else ({}, 0)
                length = _length(fields)
                rows.append((at, size, None if length is None else header + length + len(RECORD_END + _CUT) - 1))
                at += size
            numbers = [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
            columns = [batch.column(0), batch.column(1), *numbers, batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "split", "at", "size", "step", "text"])

    lines = spark.read.option("lineSep", _CUT).text(path)
    source = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    return source.mapInArrow(compute, "file string, split bigint, at bigint, size bigint, step bigint, text binary")


def _reached_runs(runs: DataFrame) -> DataFrame:
    """(file, run, entry) of the runs reached from the first one of each file, by pointer jumping.

    ``runs`` has, per run of records without a gap, the run that it leads to
    and the position where it enters it.
    """
    reached = runs.filter("run = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    jumps = runs.filter("next_run is not null").select("file", "run", "next_run", "entry")
    while not jumps.isEmpty():
        reached = stored(
            reached.unionByName(
                reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("next_run").alias("run"), "entry")
            ),
            "warc-reached",
        )
        second = jumps.select("file", F.col("run").alias("next_run"), F.col("next_run").alias("last_run"), F.col("entry").alias("last_entry"))
        jumps = stored(
            jumps.join(second, ["file", "next_run"]).select(
                "file", "run", F.col("last_run").alias("next_run"), F.col("last_entry").alias("entry")
            ),
            "warc-jumps",
        )
    return reached


def _exceptions(segments: DataFrame) -> DataFrame:
    """(file, split, at, position, owner) of the pieces that are not a whole record by themselves.

    owner is the position of the record that the piece belongs to, null for
    text that belongs to none.
    """
    in_file = Window.partitionBy("file").orderBy("split")
    totals = segments.groupBy("file", "split").agg(F.sum("size").alias("total"))
    starts = totals.select("file", "split", (F.sum("total").over(in_file) - F.col("total")).alias("start"))
    by_position = Window.partitionBy("file").orderBy("position")
    placed = segments.join(starts, ["file", "split"]).withColumn("position", F.col("start") + F.col("at"))
    gap = F.coalesce((F.lag("step").over(by_position) != F.lag("size").over(by_position)).cast("int"), F.lag(F.lit(1), 1, 0).over(by_position))
    numbered = stored(
        placed.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_position)).drop("start", "gap"), "warc-candidates"
    )
    ends = numbered.groupBy("file", "run").agg(F.max(F.struct("position", (F.col("position") + F.col("step")).alias("target")))["target"].alias("entry"))
    targets = numbered.select("file", F.col("position").alias("entry"), F.col("run").alias("next_run"))
    runs = ends.join(targets, ["file", "entry"], "left")
    reached = _reached_runs(stored(runs, "warc-runs"))
    record = F.when((F.col("position") >= F.col("entry")) & F.col("step").isNotNull(), F.col("position"))
    owned = numbered.join(reached, ["file", "run"], "left").withColumn("record", record)
    before = by_position.rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("record").isNotNull(), F.struct("record", (F.col("record") + F.col("step")).alias("stop"))), True).over(before)
    # A file's last piece also holds the end of its record, so its step is shorter than its size.
    whole = F.col("record").isNotNull() & (F.col("step") <= F.col("size"))
    return (
        owned.withColumn("last", last)
        .filter(~whole)
        .select("file", "split", "at", "position", F.when(F.col("position") < F.col("last.stop"), F.col("last.record")).alias("owner"))
    )


def _parse(records: DataFrame) -> DataFrame:
    """Fields and payload of whole records given as binary ``text``."""
    names = ["record_type", "record_id", "refers_to", "target_uri", "payload_digest"]
    keys = [b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-target-uri", b"warc-payload-digest"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                fields, header = _fields(text)
                content = text[header : header + (_length(fields) or 0)]
                payload_bytes = len(content)
                if fields.get(b"content-type", b"").startswith(b"application/http"):
                    http, http_header = _fields(content)
                    content = content[http_header:]
                    payload_bytes = _length(http) if _length(http) is not None else len(content)
                values = [fields[k].decode("utf-8", "replace") if k in fields else None for k in keys]
                rows.append((*values, payload_bytes, content))
            columns = list(zip(*rows)) if rows else [[]] * 7
            types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*names, "payload_bytes", "payload"])

    schema = ", ".join(f"{name} string" for name in names)
    return records.select("text").mapInArrow(compute, f"{schema}, payload_bytes bigint, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the uncompressed archives in ``path``.

    record_type, record_id, refers_to, target_uri, payload_digest (as written),
    payload_bytes (of the full payload, also where a revisit leaves it out) and
    payload. Fields that a record lacks are null. Text after the last valid
    record of a file is left out.
    """
    # How Spark splits the files can change from one scan to the next, so the pieces are stored with their text.
    segments = stored(_segments(spark, path), "warc-segments", compression="zstd")
    exceptions = stored(_exceptions(segments.drop("text")), "warc-exceptions")
    pieces = segments.join(exceptions.withColumn("exception", F.lit(True)), ["file", "split", "at"], "left")
    rejoined = (
        pieces.filter("owner is not null")
        .groupBy("file", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("position", "text"))).alias("parts"))
        .select(
            F.aggregate(
                F.slice("parts", F.lit(2), F.size("parts")),
                F.col("parts")[0]["text"],
                lambda text, part: F.concat(text, F.lit(_CUT.encode()), part["text"]),
            ).alias("text")
        )
    )
    return _parse(pieces.filter("exception is null").select("text").unionByName(rejoined))
