"""Word splitting and hashing of word sequences inside tasks."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash


def gram_hashes(words: list[bytes], size: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``size`` consecutive words joined by one space (empty if fewer words)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words)))
    # Word i ends at ends[i] plus one space for every word before it.
    starts = [0, *(end + i for i, end in enumerate(ends[: count - 1], 1))]
    stops = (end + i for i, end in enumerate(ends[size - 1 :], size - 1))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops)), np.uint64, count)
