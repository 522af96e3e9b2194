"""Near-duplicate documents by SimHash fingerprints and bit-sliced Hamming comparison.

1. Each text becomes a 64-bit fingerprint: a bit is set if it is set in more
   than half of the hashes of the text's word shingles.
2. Equal fingerprints collapse to one, so a text copied a million times costs
   one comparison partner.
3. Two fingerprints within ``radius`` bits of each other agree on at least two
   of ``radius + 2`` bit blocks. Every pair of blocks defines a bucket, so each
   near pair meets in some bucket and far pairs rarely do.
4. Inside a bucket fingerprints are compared bit-sliced: bit p of 64
   fingerprints lies in one machine word (a *plane*), and carry-save counters
   update 64 distances with a few bitwise operations per plane. A word whose 64
   distances all exceed the radius is abandoned. Buckets of more than
   ``TILE`` fingerprints are split into slices that meet pairwise, so no task
   ever holds a whole large bucket.
5. Each task reduces the links it finds to a spanning forest; connected
   components of the remaining links are found with large-star / small-star.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.clusters import component_roots
from .storage import stored
from .text import gram_hashes

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE = 16_384
BITS = 64
_FULL = np.uint64(2**64 - 1)
_HASH_BLOCK = 65_536
_PAIR_BLOCK = 8_192


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 if it has no words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text shorter than one shingle counts as a single shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones = np.zeros(BITS, np.int64)
    total = len(words) - size + 1
    for start in range(0, total, _HASH_BLOCK):
        hashes = gram_hashes(words[start : start + _HASH_BLOCK + size - 1], size, HASH_SEED)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(id_col, fingerprint bigint) for every row of ``documents``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"])

    rows = documents.select(id_col, F.col(text_col).cast("binary").alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(compute, f"`{id_col}` {id_type}, fingerprint bigint")


def _merge(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Union the sets of ``u[i]`` and ``v[i]``; labels point at the smallest index of each set."""
    while True:
        a, b = label[u], label[v]
        apart = a != b
        if not apart.any():
            return label
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _word_pairs(groups: np.ndarray) -> np.ndarray:
    """(i, j), i <= j: the 64-lane words that hold members of a common group."""
    words = -(-len(groups) // BITS)
    bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    first, last = bounds[:-1] // BITS, (bounds[1:] - 1) // BITS
    pairs = [np.stack([np.arange(words)] * 2, axis=1)]
    for a, b in set(zip(first[first < last].tolist(), last[first < last].tolist())):
        i, j = np.triu_indices(b - a + 1, 1)
        pairs.append(np.stack([i + a, j + a], axis=1))
    return np.unique(np.concatenate(pairs), axis=0)


def _within_radius(planes: np.ndarray, query: np.ndarray, target: np.ndarray, radius: int) -> np.ndarray:
    """Per query, the lanes of its target word at distance ``radius`` or less, as a bit mask.

    Counters start at 2**k - 1 - radius, so they overflow exactly when a
    distance exceeds the radius.
    """
    hits = np.zeros(len(query), np.uint64)
    width = radius.bit_length()
    start = 2**width - 1 - radius
    live = np.arange(len(query))
    counters = [np.full(len(query), _FULL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(len(query), np.uint64)
    for p in range(BITS):
        carry = planes[p][target] ^ (np.uint64(0) - (query >> np.uint64(p) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if p % 8 == 7:
            near = over != _FULL
            if 2 * np.count_nonzero(near) < len(near):
                live, query, target, over = live[near], query[near], target[near], over[near]
                counters = [c[near] for c in counters]
                if not len(live):
                    return hits
    hits[live] = ~over
    return hits


def link_forest(prints: np.ndarray, groups: np.ndarray, radius: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint, the index of the first one it is linked to, directly or through others.

    ``groups`` (sorted) says which fingerprints must be compared. Links that
    are found between members of different groups are kept: they are as near.
    """
    n = len(prints)
    padded = np.zeros(-(-n // BITS) * BITS, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    used = np.full(len(padded) // BITS, _FULL)
    if n % BITS:
        used[-1] = np.uint64(2 ** (n % BITS) - 1)
    label = np.arange(n)
    pairs = _word_pairs(groups)
    for block in range(0, len(pairs), _PAIR_BLOCK):
        source, target = pairs[block : block + _PAIR_BLOCK].T
        for lane in range(BITS):
            inside = source * BITS + lane < n
            index, words = (source * BITS + lane)[inside], target[inside]
            hits = _within_radius(planes, prints[index], words, radius) & used[words]
            later = np.uint64((2**64 - 1) & ~(2 ** (lane + 1) - 1))
            hits[source[inside] == words] &= later
            found = np.flatnonzero(hits)
            if len(found):
                row, other = np.nonzero(np.unpackbits(hits[found].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                label = _merge(label, index[found][row], words[found][row] * BITS + other)
    return label


def _block_masks(radius: int) -> list[int]:
    """Signed bit masks of every pair of ``radius + 2`` nearly equal bit blocks."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [2**b - 2**a for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def _tiles(size: Column, fingerprint: Column) -> Column:
    """The tiles of its bucket that a fingerprint belongs to: one, or one for each slice of a large bucket."""
    slices = F.ceil(size / TILE).cast("long")
    own = F.pmod(F.xxhash64(fingerprint), slices)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), slices - 1),
        lambda other: F.least(own, other) * slices + F.greatest(own, other),
    )


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b), a > b, between distinct fingerprints: as many as connect all that are within ``radius`` bits."""
    buckets = F.array(
        *[F.xxhash64(F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(mask))) for t, mask in enumerate(_block_masks(radius))]
    )
    entries = prints.select("fingerprint", F.explode(buckets).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    tiles = (
        entries.join(shared, "bucket")
        .select("bucket", "fingerprint", F.explode(_tiles(F.col("size"), F.col("fingerprint"))).alias("tile"))
        .select(F.xxhash64("bucket", "tile").alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            label = link_forest(values.view(np.uint64), groups, radius)
            linked = np.flatnonzero(label != np.arange(len(label)))
            one, other = values[linked], values[label[linked]]
            differ = one != other
            a, b = np.maximum(one, other)[differ], np.minimum(one, other)[differ]
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        groups, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = np.searchsorted(groups, groups[-1]) if len(groups) else 0  # the last tile may go on
            if whole >= TILE:
                yield links(groups[:whole], values[:whole])
                groups, values = groups[whole:], values[whole:]
        if len(groups):
            yield links(groups, values)

    return tiles.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: id_col, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id among the documents reachable over links of
    at most ``radius`` differing bits, the document itself included. Null and
    wordless texts have fingerprint 0 and are linked like any other. Repeated
    rows stay repeated. A null id names no component: such a row takes the
    smallest id of its group, null if the group has none. Other columns are ignored.
    """
    prints = stored(fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE,
) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest id.

    A row without an id stays only if its group has no id at all. Of several rows
    with the same id, or with none, the text's hash decides, and of copies any one stays.
    """
    # Unrelated texts may share an id or have none, so the text's hash tells apart which group a row is of.
    missing = F.col(id_col).isNull().alias("missing")
    key = F.struct(missing, F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    keyed = documents.select(key.alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("document"))
    groups = near_duplicates(keyed, "key", "text", shingle_words, radius)
    chosen = groups.select(F.col("component_id").alias("key")).distinct()
    # Joined on a text form of the key, since parts of the key may be null.
    named = F.to_json("key").alias("name")
    kept = keyed.select(named, "document").join(chosen.select(named), "name", "left_semi")
    return kept.dropDuplicates(["name"]).select("document.*")
