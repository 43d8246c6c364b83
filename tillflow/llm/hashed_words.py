"""Words of many texts as 64-bit hashes, computed on whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import compute

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most_bytes`` in a text column; one row at least."""
    sizes = np.cumsum(compute.binary_length(batch[column]).fill_null(0).to_numpy(False))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and each text's first place among them (and the end).

    Words are what stands between ASCII white space; A to Z count as a to z. A null
    text has no word.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    chars = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    solid = np.zeros(len(chars) + 1, bool)
    solid[:-1] = ~_SPACE[chars]
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    cut = edges[(edges > 0) & (edges < len(chars))]
    begins[cut] = solid[cut]  # a word never reaches from one text into the next
    ends = solid[:-1] & ~solid[1:]
    ends[cut - 1] = solid[cut - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = 1 << max(20, int(len(chars)).bit_length())
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_LOWER[chars] * _powers(size, _BASE)[: len(chars)], out=sums[1:])
    hashes = (sums[stop] - sums[start]) * _powers(size, pow(_BASE, -1, 1 << 64))[start]
    return mix(hashes), np.searchsorted(start, edges)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` words in a row; shorter texts are one shingle, empty ones none."""
    if not len(words):
        return words
    window = min(size, len(words))
    hashes = np.full(len(words) - window + 1, window, np.uint64)
    for i in range(window):
        hashes = mix(hashes + words[i : len(words) - window + 1 + i])
    return np.unique(hashes)
