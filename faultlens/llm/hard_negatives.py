"""Hard negatives by exact inner products, scored with subset-sum tables.

Vector components become whole numbers. For every eight dimensions an anchor's
256 possible subset sums are computed once. A candidate's components are stored
bit by bit: the p-th bits of eight dimensions form one byte, which looks up the
sum of the anchor's components where that bit is set. Going from the highest bit
to the lowest, doubling the running score and adding the looked-up sums gives the
full inner product without multiplying.

Anchors are taken in blocks of at most ``ANCHOR_BLOCK``, which bounds what a
task holds. For each block every candidate is scored where it lies; tasks keep
only the best few rows per anchor, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import asc, desc, sort_columns
from ..operators.relational import number_rows, spread
from ..session import work_folder
from .storage import stored
from .vectors import complete_vectors

ANCHOR_EVERY = 50
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95
ANCHOR_BLOCK = 8_192
_TABLE_ANCHORS = 256
_CANDIDATES = 4_096
_NONE = np.iinfo(np.int64).min + 1
_TRIPLETS = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)


def whole_components(embedding: Column, dims: int, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; held within a range in which scores fit 64 bits."""
    most = 2 ** ((62 - max(1, dims).bit_length()) // 2)
    return F.transform(
        embedding, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(most)), F.lit(-most))
    )


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for every eight dimensions, the sum of each subset of an anchor's components."""
    count, dims = anchors.shape
    parts = anchors.reshape(count, dims // 8, 8).transpose(1, 2, 0)
    sums = np.zeros((dims // 8, 256, count), anchors.dtype)
    for bit in range(8):
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + parts[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """(planes, groups, rows) bytes: bit p of eight dimensions each, the sign's plane last."""
    width = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    planes = [np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(width)]
    return np.ascontiguousarray(np.stack(planes))


def table_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors): inner products of all candidates with all anchors of the tables."""
    score = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(score)
    for p in reversed(range(len(planes))):
        score += score
        for table, places in zip(sums, planes[p]):
            np.take(table, places, axis=0, out=looked_up, mode="clip")
            if p == len(planes) - 1:  # in two's complement the highest bit counts negative
                score -= looked_up
            else:
                score += looked_up
    return score


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to a multiple of eight dimensions."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)
    return np.pad(values.astype(np.int64), ((0, 0), (0, -dims % 8)))


@dataclass
class _Best:
    """The best few candidates of every anchor so far: highest score, then smallest id."""

    score: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def empty(cls, shape: tuple[int, ...]) -> _Best:
        return cls(np.full(shape, _NONE), np.zeros(shape, np.int64))

    def add(self, rows: slice | np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        score = np.concatenate([self.score[rows], score], axis=-1)
        vec_id = np.concatenate([self.vec_id[rows], vec_id], axis=-1)
        order = np.lexsort((vec_id, -score), axis=-1)[..., : self.score.shape[-1]]
        self.score[rows] = np.take_along_axis(score, order, axis=-1)
        self.vec_id[rows] = np.take_along_axis(vec_id, order, axis=-1)


@dataclass
class AnchorBlock:
    """Up to ``ANCHOR_BLOCK`` anchors, sorted by label, as sent to every task."""

    vec_id: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    positive_score: np.ndarray | None = None  # (anchors, positives), _NONE where there are fewer

    def tables(self, rows: slice, reach: int) -> np.ndarray:
        """Subset sums of some anchors, in 32 bits where no score can exceed them."""
        part = self.vectors[rows]
        largest = int(np.abs(part).max(initial=0)) * part.shape[1] * 2 * (reach + 1)
        return subset_sums(part.astype(np.int32 if largest < 2**31 else np.int64))


def _same_label(block: AnchorBlock, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: _Best) -> None:
    """Offer candidates to the anchors of their own label."""
    reach = int(np.abs(vectors).max(initial=0))
    for label in np.intersect1d(labels, block.label):
        mine = labels == label
        planes, own = bit_planes(vectors[mine]), ids[mine]
        first, stop = np.searchsorted(block.label, [label, label + 1])
        for at in range(first, stop, _TABLE_ANCHORS):
            rows = slice(at, min(stop, at + _TABLE_ANCHORS))
            score = table_scores(block.tables(rows, reach), planes).T.astype(np.int64)
            score[block.vec_id[rows, None] == own] = _NONE
            take = min(best.score.shape[-1], len(own))
            top = np.argsort(-score, axis=-1, kind="stable")[:, :take]  # candidates come sorted by id
            best.add(rows, np.take_along_axis(score, top, axis=-1), own[top])


def _other_labels(
    block: AnchorBlock, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: _Best, least: int, most: int
) -> None:
    """Offer candidates of other labels to every positive whose score they lie close enough below."""
    reach = int(np.abs(vectors).max(initial=0))
    planes, count = bit_planes(vectors), len(ids)
    for at in range(0, len(block.label), _TABLE_ANCHORS):
        rows = slice(at, at + _TABLE_ANCHORS)
        score = table_scores(block.tables(rows, reach), planes).T.astype(np.int64)
        positive = block.positive_score[rows]
        known = np.where(positive == _NONE, 0, positive)
        low, high = -(-least * known // 100), most * known // 100
        score[block.label[rows, None] == labels] = _NONE
        order = np.argsort(-score, axis=-1, kind="stable")
        falling = np.take_along_axis(score, order, axis=-1)
        first = np.stack([np.searchsorted(-row, -top) for row, top in zip(falling, high)])
        place = first[..., None] + np.arange(best.score.shape[-1])
        inside = np.minimum(place, count - 1).reshape(len(order), -1)
        found = np.take_along_axis(falling, inside, axis=-1).reshape(place.shape)
        chosen = ids[np.take_along_axis(order, inside, axis=-1)].reshape(place.shape)
        fits = (place < count) & (found >= low[..., None]) & (positive != _NONE)[..., None]
        best.add(rows, np.where(fits, found, _NONE), chosen)


def _best_candidates(candidates: DataFrame, block: AnchorBlock, dims: int, keep: tuple[int, ...], offer) -> DataFrame:
    """(anchor, positive, score, vec_id): each task's best candidates per anchor, or per anchor and positive."""
    shared = candidates.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = _Best.empty((len(anchors.label), *keep))
        for batch in batches:
            for start in range(0, batch.num_rows, _CANDIDATES):
                part = batch.slice(start, _CANDIDATES)
                ids = part.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                offer(anchors, ids[order], part.column(1).to_numpy()[order], _matrix(part.column(2), dims)[order], best)
        place = np.nonzero(best.score != _NONE)
        columns = [place[0], place[1] if len(keep) > 1 else np.zeros_like(place[0]), best.score[place], best.vec_id[place]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "score", "vec_id"])

    return candidates.mapInArrow(search, "anchor bigint, positive bigint, score bigint, vec_id bigint")


_BEST_FIRST = desc("score") + asc("vec_id")


def _ranked(found: DataFrame, keys: list[str], keep: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns(_BEST_FIRST)))
    return found.withColumn("rank", rank).filter(F.col("rank") <= keep)


def _read_block(anchors: DataFrame, number: int, dims: int) -> AnchorBlock:
    rows = anchors.filter(F.col("block") == number).select("vec_id", "label", "vector").toArrow().combine_chunks()
    ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
    order = np.lexsort((ids, labels))
    return AnchorBlock(ids[order], labels[order], _matrix(rows.column("vector").combine_chunks(), dims)[order])


def _block_triplets(
    candidates: DataFrame, block: AnchorBlock, dims: int, positives: int, negatives: int, least_percent: int, most_percent: int
) -> DataFrame:
    """The triplets of one block of anchors."""
    found = _best_candidates(candidates, block, dims, (positives,), _same_label)
    # At most ``positives`` rows for each anchor of the block.
    top = _ranked(found, ["anchor"], positives).select("anchor", "rank", "score", "vec_id").toPandas()
    score = np.full((len(block.label), positives), _NONE)
    score[top["anchor"], top["rank"] - 1] = top["score"]
    offer = partial(_other_labels, least=least_percent, most=most_percent)
    found = _best_candidates(candidates, replace(block, positive_score=score), dims, (positives, negatives), offer)
    pairs = pa.table({
        "anchor": pa.array(top["anchor"], pa.int64()),
        "positive": pa.array(top["rank"] - 1, pa.int64()),
        "anchor_id": pa.array(block.vec_id[top["anchor"]], pa.int64()),
        "positive_id": pa.array(top["vec_id"], pa.int64()),
        "positive_score": pa.array(top["score"], pa.int64()),
    })
    keys = ["anchor", "positive"]
    best = _ranked(found, keys, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    named = best.join(candidates.sparkSession.createDataFrame(pairs), keys)
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_hard_negatives(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """Triplets of an anchor, a row of its label and a row of another label that scores nearly as high.

    Anchors are the rows whose id is divisible by ``anchor_every``. An anchor's
    positives are its best ``positives`` other rows of the same label; each gets
    the best ``negatives`` rows of other labels scoring between ``least_percent``
    and ``most_percent`` of it. Scores are inner products of the components times
    ``scale``, rounded down; of equal scores the smaller id comes first.

    Columns: anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score, negative_score. Rows with a null id or label, a null vector,
    one with null or non-finite components, or one shorter than the longest take
    no part. Rows that share their id with an anchor are never its positives; a
    repeated row otherwise counts each time. Other columns are ignored. A positive
    without a fitting negative has no row.
    """
    spark = vectors.sparkSession
    named = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    )
    usable, dims = complete_vectors(named.dropna(subset=["vec_id", "label"]), "vector")
    candidates = stored(usable.withColumn("vector", whole_components(F.col("vector"), dims, scale)), "whole-vectors")
    anchors = number_rows(candidates.filter(F.col("vec_id") % anchor_every == 0), asc("vec_id"), "number")
    anchors = stored(anchors.withColumn("block", F.floor((F.col("number") - 1) / anchor_block)), "anchors")
    candidates = spread(candidates)
    path = work_folder(spark, "hard-negatives")
    spark.createDataFrame([], _TRIPLETS).write.parquet(path)
    for number in range(-(-anchors.count() // anchor_block)):
        block = _read_block(anchors, number, dims)
        triplets = _block_triplets(candidates, block, dims, positives, negatives, least_percent, most_percent)
        triplets.write.mode("append").parquet(path)
    return spark.read.schema(_TRIPLETS).parquet(path)
