"""Word-piece counts by a linear longest-match automaton.

Greedy tokenisation cuts a word into the longest vocabulary pieces from left to
right. The automaton is the vocabulary's trie with a failure link per node:
where no child continues the match, the link leads to the node that holds what
remains after the pieces found so far are cut off, and a number says how many
pieces that were. Counting then takes one pass over a word, without building
its pieces or going back. (Song et al., "Fast WordPiece Tokenization", 2021.)
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CACHED_WORDS = 400_000
_CACHED_BYTES = 64  # longer words, such as sentences written without spaces, seldom recur
_DEAD = -1


class PieceCounter:
    """Counts greedy pieces of byte strings. A string that the pieces cannot spell counts as one unknown piece."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self._next: dict[int, int] = {}
        self._link, self._cut = [_DEAD], [0]
        edges, whole = [], set()
        for piece in vocabulary:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self._next:
                    self._next[key] = len(edges) + 1
                    edges.append((node, byte))
                node = self._next[key]
            whole.add(node)
        whole.discard(0)
        self._link += [_DEAD] * len(edges)
        self._cut += [0] * len(edges)
        depth = [0]
        for parent, _ in edges:
            depth.append(depth[parent] + 1)
        for node in sorted(range(1, len(edges) + 1), key=depth.__getitem__):
            if node in whole:
                self._link[node], self._cut[node] = 0, 1
                continue
            parent, byte = edges[node - 1]
            link, cut = self._link[parent], self._cut[parent]
            while link != _DEAD and link << 8 | byte not in self._next:
                cut += self._cut[link]
                link = self._link[link]
            if link != _DEAD:
                self._link[node], self._cut[node] = self._next[link << 8 | byte], cut

    def count(self, word: bytes) -> int:
        node, pieces = 0, 0
        for byte in word:
            while (following := self._next.get(node << 8 | byte)) is None:
                pieces += self._cut[node]
                node = self._link[node]
                if node == _DEAD:
                    return 1
            node = following
        while node:
            pieces += self._cut[node]
            node = self._link[node]
            if node == _DEAD:
                return 1
        return pieces


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


class _WordCounts(dict):
    """Piece counts of words, each counted once; a word is matched with the space before it."""

    def __init__(self, counter: PieceCounter):
        self._counter = counter

    def __missing__(self, word: bytes) -> int:
        pieces = self._counter.count(b" " + word)
        if len(word) <= _CACHED_BYTES and len(self) < _CACHED_WORDS:
            self[word] = pieces
        return pieces


def count_tokens(documents: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id_col, n_words (split at ASCII white space) and n_tokens (their greedy pieces).

    Null and empty texts have 0 of both. Repeated rows are counted each; other columns are ignored.
    """
    counter = documents.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _WordCounts(counter.value)
        for batch in batches:
            words, tokens = [], []
            for start in range(0, batch.num_rows, 512):
                for text in batch.column(1).slice(start, 512).to_pylist():
                    split = (text or b"").split()
                    words.append(len(split))
                    tokens.append(sum(map(counts.__getitem__, split)))
            columns = [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "n_tokens"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        compute, f"`{id_col}` {id_type}, n_words bigint, n_tokens bigint"
    )
