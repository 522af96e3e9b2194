"""Benchmark decontamination by winnowed fingerprints.

A passage counts as shared if ``window`` consecutive words of a benchmark item
(all its words, if it has fewer) occur in a document. Winnowing hashes every
k-word gram and keeps the least hash of each window as its fingerprint. Equal
windows have equal fingerprints, so no shared passage is missed.

Only document windows whose fingerprint passes a Bloom filter of the
benchmark's leave the task that read the text. The filter has a fixed size
however large the benchmark is. Fingerprints that pass are joined with the
benchmark's, and a hit must extend to the whole window: both sides' words are
compared by a 128-bit digest. Neighbouring windows add up to longer passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import gram_hashes

WINDOW_WORDS = 13
CONTAMINATED_SHARE = 20  # a document is contaminated if at least 1 of so many words is hit
_FILTER_BITS = 2**26  # 8 MB
# Lower-cases A-Z and turns every ASCII character other than a letter or digit into a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_WINDOW_TYPE = pa.struct(
    [("fingerprint", pa.int64()), ("window", pa.binary()), ("start", pa.int32()), ("stop", pa.int32())]
)


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def winnow(words: list[bytes], window: int) -> np.ndarray:
    """The fingerprint of every window of ``window`` words: the least hash of the grams in it."""
    size = (window + 1) // 2
    hashes = gram_hashes(words, size, seed=window)
    run = window - size + 1
    if len(hashes) < run:
        return hashes[:0]
    return np.lib.stride_tricks.sliding_window_view(hashes, run).min(axis=1)


def _windows(words: list[bytes], window: int, starts: np.ndarray, fingerprints: np.ndarray) -> pa.StructArray:
    """The windows at ``starts``, each with its fingerprint and a 128-bit digest of its words."""
    digests = [xxhash.xxh3_128_digest(b" ".join(words[s : s + window])) for s in starts.tolist()]
    columns = [
        pa.array(fingerprints.view(np.int64)), pa.array(digests, pa.binary()),
        pa.array(starts, pa.int32()), pa.array(starts + window, pa.int32()),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_WINDOW_TYPE))


def _benchmark_windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """One row per distinct window: its number of words, fingerprint, digest and the ids of the items that hold it."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = split_words(text)
                length = min(window, len(words))
                if length:
                    fingerprints = winnow(words, length)
                    found = _windows(words, length, np.arange(len(fingerprints)), fingerprints)
                    columns = [pa.array([x] * len(found), t) for x, t in ((item, pa.string()), (length, pa.int32()))]
                    names = ["item_id", "length", "fingerprint", "window"]
                    yield pa.RecordBatch.from_arrays([*columns, *found.flatten()[:2]], names=names)

    rows = items.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))
    found = rows.mapInArrow(compute, "item_id string, length int, fingerprint bigint, window binary")
    return found.groupBy("length", "fingerprint", "window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _bloom_filter(windows: DataFrame) -> np.ndarray:
    """A bit for every benchmark fingerprint; at most ``_FILTER_BITS`` / 64 words reach the driver."""
    bit = F.pmod("fingerprint", F.lit(_FILTER_BITS))
    mask = F.expr("shiftleft(1L, cast(pmod(fingerprint, 64) as int))")
    words = windows.select(F.shiftright(bit, 6).alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    bits = np.zeros(_FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return bits.view(np.uint64)


def _document_windows(documents: DataFrame, id_col: str, text_col: str, lengths: list[int], bits: np.ndarray) -> DataFrame:
    """Per document row: a row number, its id, its word count and the windows whose fingerprint passes the filter."""
    filter_bits = documents.sparkSession.sparkContext.broadcast(bits)

    def candidates(words: list[bytes]) -> Iterator[pa.StructArray]:
        for length in lengths:
            fingerprints = winnow(words, length)
            slot = fingerprints & np.uint64(_FILTER_BITS - 1)
            passed = filter_bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
            if passed.any():
                yield _windows(words, length, np.flatnonzero(passed), fingerprints[passed])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            counts, offsets, found = [], [0], [pa.array([], _WINDOW_TYPE)]
            for text in batch.column(1):
                words = split_words(text.as_py())
                of_text = list(candidates(words))
                counts.append(len(words))
                offsets.append(offsets[-1] + sum(map(len, of_text)))
                found += of_text
            columns = [
                pa.array(range(row, row + batch.num_rows), pa.int64()), batch.column(0), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(found)),
            ]
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "n_words", "windows"])

    id_type = documents.schema[id_col].dataType.simpleString()
    window_type = "struct<fingerprint:bigint,window:binary,start:int,stop:int>"
    rows = documents.select(id_col, F.col(text_col).cast("binary"))
    return rows.mapInArrow(compute, f"row bigint, id {id_type}, n_words bigint, windows array<{window_type}>")


def _covered(spans: Column) -> Column:
    """How many words lie in any of the spans, which are in order of their starts."""

    def add(seen: Column, span: Column) -> Column:
        new = span["stop"] - F.greatest(span["start"], seen["end"])
        return F.struct((seen["n"] + F.greatest(new, F.lit(0))).alias("n"), F.greatest(seen["end"], span["stop"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen["n"].cast("long"))


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """Per document: id_col, n_words, n_hit, item_ids (sorted strings) and contaminated.

    n_hit counts the words inside any shared passage, each once. A document is
    contaminated if some word and at least one in ``CONTAMINATED_SHARE`` is hit.
    Null and wordless documents have no words and no hits; items without words
    occur nowhere; an item without an id marks words but is not listed.
    Repeated rows stay repeated and other columns are ignored.
    """
    # Windows of the same items share a key, so that a document meets a common passage once, not once per item.
    known = _benchmark_windows(benchmark, item_col, item_text_col, window)
    known = stored(known.withColumn("items", F.md5(F.to_json("item_ids"))), "benchmark-windows")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # at most ``window`` values
    rows = stored(_document_windows(documents, id_col, text_col, lengths, _bloom_filter(known)), "document-windows")
    shared = rows.select("row", F.inline("windows")).join(known.select("fingerprint", "window", "items"), ["fingerprint", "window"])
    hits = shared.groupBy("row").agg(
        _covered(F.sort_array(F.collect_list(F.struct("start", "stop")))).alias("n_hit"),
        F.sort_array(F.collect_set("items")).alias("found"),
    )
    hits = stored(hits, "benchmark-hits")
    # Item lists are put together once for all documents that hold passages of the same items.
    lists = known.groupBy("items").agg(F.any_value("item_ids").alias("item_ids"))
    listed = hits.select("found").distinct().select("found", F.explode("found").alias("items")).join(lists, "items")
    listed = listed.select("found", F.explode("item_ids").alias("item_id")).groupBy("found").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select("row", F.col("id").alias(id_col), "n_words").join(hits, "row", "left").join(listed, "found", "left").select(
        id_col,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """``documents`` without the contaminated ones.

    Each row is judged by its own text, also if other rows share its id or none has one.
    """
    # Ids may be missing or repeated; rows with the same id and text have the same verdict.
    digest = F.sha2(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")), 256)
    key = F.concat_ws(":", digest, F.col(id_col).cast("string"))
    texts = documents.select(key.alias("_bad"), F.col(text_col).alias("_text"))
    overlap = benchmark_overlap(texts, benchmark, "_bad", "_text", item_col, item_text_col, window)
    bad = overlap.filter("contaminated").select("_bad")
    return documents.join(bad, key == bad["_bad"], "left_anti")
