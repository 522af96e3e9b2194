"""Packing documents into fixed-length training sequences by concatenating and cutting.

All documents form one long token stream, each followed by an end token, and
the stream is cut every ``capacity`` tokens. Two passes give every document
its place in the stream without bringing documents together: tasks tokenise
their rows and number tokens from the start of their partition; a prefix sum
over the partition totals (one row per partition) then turns these into global
offsets. A document that crosses a cut continues in the next sequence.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

CAPACITY = 2048
END_TOKEN = 1
_ID_BYTES = 4
_CACHED_WORDS = 400_000
_CACHED_BYTES = 64  # longer words, such as sentences written without spaces, seldom recur
_LAST_LATIN = "\u024f"


def _byte_characters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write bytes: visible Latin-1 as itself, the rest from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()


class _WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, looked up once per word.

    Holds for byte-level tokenizers that ignore case, drop white space and never
    join text across it, or letters with punctuation. A word of Latin letters is
    then a single piece, so its ids come straight from the tokenizer's model,
    without the far slower normalising and splitting that other words need.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model

    def _ids(self, text: str) -> bytes:
        letters = text.rstrip(string.punctuation)
        plain = letters.lower()
        if not plain.isalpha() or not (plain.isascii() or max(plain) <= _LAST_LATIN):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif len(letters) < len(text):
            return self[letters.encode()] + self[text[len(letters) :].encode()]
        else:
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [token.id for token in self._model.tokenize(plain)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        value = self._ids(word.decode("utf-8", "replace"))
        if len(word) <= _CACHED_BYTES and len(self) < _CACHED_WORDS:
            self[word] = value
        return value


def _tokenised(documents: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_token: int) -> DataFrame:
    """(part, first, id, ids): each row's token ids and its first token's number within its partition."""
    source = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_token.to_bytes(_ID_BYTES, "little")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, words = TaskContext.get().partitionId(), 0, _WordIds(source.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                piece = batch.slice(start, 512)
                ids = [b"".join(map(words.__getitem__, (t or b"").split())) + end for t in piece.column(1).to_pylist()]
                firsts = []
                for value in ids:
                    firsts.append(first)
                    first += len(value) // _ID_BYTES
                columns = [pa.array([part] * len(ids), pa.int32()), pa.array(firsts, pa.int64()), piece.column(0), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "first", "id", "ids"])

    id_type = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(id_col, F.col(text_col).cast("binary"))
    return rows.mapInArrow(compute, f"part int, first bigint, id {id_type}, ids binary")


def pack(
    documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece of a document: where its tokens lie and what they are.

    Columns: id_col, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit token ids), doc_tokens, sequence_id and
    offset (the piece's place in its sequence). Every sequence but the last is
    full, so there is no padding within the stream. Null and empty texts
    consist of their end token. Repeated rows are packed each; a null id is
    carried along; other columns are ignored. An empty table has no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    staged = stored(_tokenised(documents, id_col, text_col, tokenizer_json, end_token), "token-ids")
    # One row per input partition, whatever the number of documents.
    totals = staged.groupBy("part").agg(F.max(F.col("first") + F.octet_length("ids") / _ID_BYTES).cast("long").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    placed = staged.join(F.broadcast(offsets), "part").select(
        F.col("id"), "ids", (F.col("before") + F.col("first")).alias("at"),
        (F.octet_length("ids") / _ID_BYTES).cast("long").alias("tokens"),
    )

    def piece(sequence):
        start = F.greatest(sequence * capacity - F.col("at"), F.lit(0).cast("long"))
        length = F.least((sequence + 1) * capacity - F.col("at"), F.col("tokens")) - start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring("ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")).alias("ids"),
            F.col("tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * capacity).alias("offset"),
        )

    windows = F.sequence(F.floor(F.col("at") / capacity), F.floor((F.col("at") + F.col("tokens") - 1) / capacity))
    return placed.select(F.col("id").alias(id_col), F.inline(F.transform(windows, piece)))
