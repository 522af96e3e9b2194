"""Mixing document sources to target weights by a low-discrepancy schedule.

1. Every source gets a target number of words: its share by weight of all words,
   at most ``max_repeats`` times its own size; what a capped source leaves is
   shared again by weight.
2. The mix is a row of slots. Slot k lies at point k of the van der Corput
   sequence (the bits of k mirrored behind the binary point), and the cumulative
   targets say which source that point falls into. Every stretch of slots then
   holds each source nearly in proportion to its target.
3. A source's documents are put into a shuffled order and repeated up to the
   target. That stream is cut into as many equal blocks as the source has slots;
   its r-th slot takes block r.

Positions within a source are prefix sums in two steps, within and between
buckets, so a source that holds a third of all documents is never in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import asc
from ..operators.relational import number_rows
from .storage import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 2_000
SHUFFLE_SEED = 42
_BUCKET_ROWS = 2_000
_SOURCE = ["unnamed", "name"]  # sorts by name, the null source last
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def count_words(text: bytes | None) -> int:
    """Runs of characters other than ASCII white space in a UTF-8 text."""
    if not text:
        return 0
    space = _SPACE[np.frombuffer(text, np.uint8)]
    return int(np.count_nonzero(space[:-1] & ~space[1:])) + int(not space[0])


def _measured(documents: DataFrame, id_col: str, source_col: str, text_col: str, seed: int) -> DataFrame:
    """(row, id, unnamed, name, shuffled, size) of every document; ``shuffled`` gives its place in the shuffled order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [count_words(text) for text in batch.column(4).to_pylist()]
            columns = [*batch.columns[:4], pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *_SOURCE, "shuffled", "size"])

    rows = documents.select(
        F.col(id_col).alias("id"),
        F.col(source_col).isNull().alias("unnamed"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("shuffled"),
        F.col(text_col).cast("binary").alias("text"),
    )
    id_type = documents.schema[id_col].dataType.simpleString()
    sized = rows.mapInArrow(count, f"id {id_type}, unnamed boolean, name string, shuffled bigint, size bigint")
    return stored(sized.withColumn("row", F.monotonically_increasing_id()), "document-sizes")


def _earlier(value: str, group: Sequence[str], *order: str) -> Column:
    """The sum of ``value`` over the rows before this one."""
    window = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0).cast("long"))


def _quotient(number: Column, divisor: Column) -> Column:
    """Whole-number division of non-negative numbers."""
    return ((number - number % divisor) / divisor).cast("long")


def _bits(number: Column, width: int) -> Column:
    """The last ``width`` bits of a number, mirrored."""
    return F.conv(F.reverse(F.lpad(F.bin(number), width, "0")), 2, 10).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to (unnamed, name, source_size).

    Sources in code point order, the null source last, take the weights in turn.
    Each round shares what capped sources leave among the others. The share per
    weight rises like Newton's method on a concave function, so few rounds
    suffice however many sources there are.
    """
    turn = (F.col("source_no") - 1) % len(weights) + 1
    numbered = number_rows(sources, asc(*_SOURCE), "source_no").select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most"),
    )
    numbered = stored(numbered, "sources")
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * share
        state = numbered.agg(
            F.count_if(above).alias("capped"),
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0)).alias("used"),
            F.sum(F.when(~above, F.col("weight"))).alias("open"),
        ).first()
        if state.capped == capped or not state.open:
            break
        share, capped = (total - state.used) / state.open, state.capped
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(share)))
    return numbered.select("source_no", *_SOURCE, "source_size", target.alias("target"))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source_no, rank, slot): which slot of the mix takes each source's ``rank``-th block.

    ``sources`` holds source_no and ``words``, the whole number of words to take.
    A source too small to own a point joins the slot of the point just before it.
    """
    first_no = F.shiftright("source_no", 16)
    spans = sources.select("source_no", "words", first_no.alias("bucket"))
    before = spans.groupBy("bucket").agg(F.sum("words").alias("sum")).select("bucket", _earlier("sum", [], "bucket").alias("before"))
    spans = spans.withColumn("low", _earlier("words", ["bucket"], "source_no")).join(before, "bucket")
    spans = spans.filter("words > 0").select("source_no", "words", (F.col("before") + F.col("low")).alias("low"))
    spans = stored(spans, "source-spans")
    size = spans.agg(F.count(F.lit(1)).alias("sources"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    slots = -(-size.words // block_words)
    width = max(1, (slots - 1).bit_length())
    cells = 1 << max(10, size.sources.bit_length())

    def cell(position: Column, count: int = cells) -> Column:
        return F.floor(position / max(1, size.words) * count)

    points = F.floor(_bits(F.col("slot"), width) / 2**width * size.words).alias("point")
    numbers = sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
    placed = numbers.select("slot", points).withColumn("cell", cell(F.col("point")))
    covered = F.sequence(cell(F.col("low")), cell(F.col("low") + F.col("words") - 1))
    inside = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("low") + F.col("words"))
    hit = placed.join(spans.select("*", F.explode(covered).alias("cell")), "cell").filter(inside).select("source_no", "slot")
    full = max(1, slots).bit_length() - 1  # the first 2**full points are evenly spaced
    nearest = _bits(cell(F.col("low"), 2**full), full) if full else F.lit(0).cast("long")
    missed = spans.join(hit.select("source_no").distinct(), "source_no", "left_anti")
    owned = hit.unionByName(missed.select("source_no", nearest.alias("slot")))
    owned = stored(owned.withColumn("bucket", F.shiftright("slot", 16)), "slots")
    counts = owned.groupBy("source_no", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("source_no", "bucket", _earlier("n", ["source_no"], "bucket").alias("before"))
    place = F.row_number().over(Window.partitionBy("source_no", "bucket").orderBy("slot")) - 1
    ranked = owned.withColumn("place", place).join(offsets, ["source_no", "bucket"])
    return ranked.select("source_no", (F.col("before") + F.col("place")).alias("rank"), "slot")


def mix(
    documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """One row per document: what the mix takes of it, and where it goes.

    Columns: id_col, source, size (words), source_size, target (words wanted of
    its source), taken (words taken, repeats counted) and ``pieces``, an array of
    (slot, offset, start, words): ``words`` words of the document from word
    ``start`` on lie ``offset`` words into the source's block in that slot.
    A source's taken words equal its target but for rounding, and no document is
    taken more than ``max_repeats`` times. Null and empty texts have size 0 and no
    pieces. A null source is a source of its own. Repeated rows are documents of
    their own; other columns are ignored. The same documents give the same mix.
    """
    sized = _measured(documents, id_col, source_col, text_col, seed)
    split = (sized.count() // _BUCKET_ROWS).bit_length()
    bucket = F.shiftrightunsigned("shuffled", 64 - split) if split else F.lit(0).cast("long")
    sized = sized.withColumn("bucket", bucket)
    totals = stored(sized.groupBy(*_SOURCE, "bucket").agg(F.sum("size").alias("sum")), "bucket-sizes")
    sources = source_targets(totals.groupBy(*_SOURCE).agg(F.sum("sum").alias("source_size")), weights, max_repeats)
    sources = stored(sources.withColumn("words", F.round("target").cast("long")), "source-targets")
    slots = stored(schedule(sources, block_words), "schedule")
    sources = sources.join(slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks")), "source_no", "left")
    # Buckets carry what is known of their source, so documents never meet by source alone.
    offsets = totals.withColumn("before", _earlier("sum", _SOURCE, "bucket")).join(sources, _SOURCE)
    placed = sized.withColumn("within", _earlier("size", [*_SOURCE, "bucket"], "shuffled", "row")).join(offsets, [*_SOURCE, "bucket"])

    longer = F.col("words") % F.col("blocks")  # this many blocks hold one word more
    block = _quotient(F.col("words"), F.col("blocks"))

    def block_start(rank: Column) -> Column:
        return rank * block + F.least(rank, longer)

    def block_at(word: Column) -> Column:
        first = _quotient(word, block + 1)
        return F.when(first < longer, first).otherwise(_quotient(word - longer, F.greatest(block, F.lit(1))))

    def lap_pieces(lap: Column) -> Column:
        start = lap * F.col("source_size") + F.col("before") + F.col("within")
        stop = F.least(start + F.col("size"), F.col("words"))

        def piece(rank: Column) -> Column:
            first = F.greatest(start, block_start(rank))
            return F.struct(
                rank.alias("rank"),
                (first - block_start(rank)).alias("offset"),
                (first - start).alias("start"),
                (F.least(stop, block_start(rank + 1)) - first).alias("length"),
            )

        return F.when(start < stop, F.transform(F.sequence(block_at(start), block_at(stop - 1)), piece)).otherwise(F.array())

    laps = F.array(*[lap_pieces(F.lit(lap).cast("long")) for lap in range(max_repeats)])
    about = ["row", "id", *_SOURCE, "size", "source_size", "target"]
    pieces = placed.select(*about, "source_no", F.inline_outer(F.flatten(laps)))
    found = pieces.join(slots, ["source_no", "rank"], "left")
    piece = F.struct("slot", "offset", "start", F.col("length").alias("words"))
    return found.groupBy(*about).agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("taken"),
        F.sort_array(F.collect_list(F.when(F.col("slot").isNotNull(), piece))).alias("pieces"),
    ).select(
        F.col("id").alias(id_col), F.when(~F.col("unnamed"), F.col("name")).alias("source"),
        "size", "source_size", "target", "taken", "pieces",
    )
