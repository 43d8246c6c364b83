"""Find benchmark passages in documents by the q-gram lemma and banded alignment.

Texts are compared by their letters and digits alone. A benchmark item is cut
into overlapping windows; a window occurs in a document if the two align with
few edits. Such an occurrence shares at least ``length + 1 - q * (edits + 1)``
q-grams with the window, all on neighbouring diagonals. So shared q-grams are
counted in overlapping bands of diagonals, bands that reach the bound are kept,
and only those are aligned. Items may share text, such as a common instruction: a
window is kept once, under the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.encoding import portions
from tillflow.llm.letters import folded

FOUND = "doc_id long, item_id long, windows long, edits long, shared_by long"
_FILTER_BITS = 22
#: Places aligned at a time, which bounds the memory.
_ALIGNED = 50_000


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q characters from each position on."""
    base, hashes = np.full(1, 0x9E3779B97F4A7C15, np.uint64), codes.astype(np.uint64)
    whole, length, power = np.zeros(len(codes) - q + 1, np.uint64), 1, base
    done, rest = 0, q
    while rest:
        if rest & 1:
            whole = whole * power + hashes[done : done + len(whole)]
            done += length
        rest >>= 1
        if rest:
            hashes = hashes[:-length] * power + hashes[length:]
            power, length = power * power, 2 * length
    whole ^= whole >> np.uint64(32)
    return whole * base


class PassageIndex:
    """Windows of benchmark items, found in texts with at most one edit per ``per_edit`` letters."""

    def __init__(self, items: list[tuple[int, str]], window: int = 64, q: int = 12, per_edit=20):
        self.q, owners = q, {}
        for item_id, text in items:
            codes = folded([text], digits=True)[0]
            codes = codes[codes > 0]
            if len(codes) >= q:
                last = max(0, len(codes) - window)
                for start in [*range(0, last, window // 2), last]:
                    owners.setdefault(codes[start : start + window].tobytes(), set()).add(item_id)
        windows = [np.frombuffer(content, np.uint32) for content in owners]
        least = lambda ids: min((i for i in ids if i is not None), default=None)
        self.owners = pa.array([least(ids) for ids in owners.values()], pa.int64())
        self.shared_by = pa.array([len(ids) for ids in owners.values()], pa.int64())
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.edits = np.minimum(self.lengths // per_edit, (self.lengths + 1) // q - 1)
        self.needed = np.maximum(1, self.lengths + 1 - q * (self.edits + 1))
        self.reach = int(self.edits.max(initial=0)) + 1  # half the width of a band
        self.widest = window
        self.codes = np.zeros((len(windows), window), np.uint32)
        grams, places = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]
        for number, codes in enumerate(windows):
            self.codes[number, : len(codes)] = codes
            grams.append(gram_hashes(codes, q))
            places.append(np.stack([np.full(len(grams[-1]), number), np.arange(len(grams[-1]))]))
        grams, places = np.concatenate(grams), np.concatenate(places, 1)
        order = np.argsort(grams, kind="stable")
        self.grams, first = np.unique(grams[order], return_index=True)
        self.first = np.append(first, len(grams))
        self.places = places[:, order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the text, window, edits) of every window's occurrences."""
        nothing = (np.zeros(0, np.int64),) * 3
        codes, starts = folded(texts, digits=True)
        kept = codes > 0
        kept[starts[1:] - 1] = True  # a 0 stays between texts, so no match crosses them
        owner = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(codes))))[kept]
        # Room before and after, so that bands may reach over the ends.
        margin = self.widest + 4 * self.reach
        codes = np.pad(codes[kept], (margin, 2 * margin))
        grams = gram_hashes(codes, self.q)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        if not len(at) or not len(self.grams):
            return nothing
        row = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[row] == grams[at]
        at, row = at[same], row[same]
        copies = self.first[row + 1] - self.first[row]
        before = np.repeat(np.cumsum(copies) - copies, copies)
        entry = np.repeat(self.first[row], copies) + np.arange(len(before)) - before
        window, place = self.places[:, entry]
        band = (np.repeat(at, copies) - place) // self.reach
        # A band is two widths wide and starts every width: each hit counts in two of them.
        keys = np.concatenate([window * len(codes) + band, window * len(codes) + band - 1])
        keys, shared = np.unique(keys, return_counts=True)
        window, band = np.divmod(keys, len(codes))
        enough = shared >= self.needed[window]
        window, start = window[enough], band[enough] * self.reach
        if not len(window):
            return nothing
        portions = range(0, len(window), _ALIGNED)
        parts = (slice(a, a + _ALIGNED) for a in portions)
        edits = np.concatenate([self.align(codes, window[p], start[p] - self.reach) for p in parts])
        good = edits <= self.edits[window]
        window, edits = window[good], edits[good]
        # An occurrence may begin anywhere in its band; half a window on, it has surely begun.
        inside = start[good] + self.reach + self.lengths[window] // 2 - margin
        return owner[np.clip(inside, 0, len(owner) - 1)], window, edits

    def align(self, codes: np.ndarray, window: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Fewest edits that turn each window into text that begins in its band at ``start``."""
        width = 4 * self.reach
        steps = np.arange(width)
        cost = np.zeros((len(window), width), np.int64)
        start = np.maximum(start, 0)
        for i in range(self.widest):
            wrong = codes[(start + i)[:, None] + steps] != self.codes[window, i][:, None]
            skipped = np.pad(cost[:, 1:], ((0, 0), (0, 1)), constant_values=self.widest) + 1
            best = np.minimum(cost + wrong, skipped)
            best = np.minimum.accumulate(best - steps, axis=1) + steps
            cost = np.where((i < self.lengths[window])[:, None], best, cost)
        return cost.min(1)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, block_chars: int = 4_000_000
) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of the benchmark (item_id, text).

    One row for each document and item: how many of the item's windows occur, the
    fewest edits among them, and how many items at most share one of them. Shared windows
    are reported for one item only. The benchmark is taken in blocks of about
    ``block_chars`` characters, each sent to every task; each block reads the
    documents once. Null and empty texts, and items of fewer than 12 letters or
    digits, match nothing. Rows that share an id are reported as one document.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    items = items.distinct()
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = None
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        part = _find_in(rows, [tuple(item) for item in block.collect()])
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.sum("windows").alias("windows"), F.min("edits").alias("edits"), F.max("shared_by").alias("shared_by")
    )


@lru_cache(maxsize=1)
def _index(items: Broadcast) -> PassageIndex:
    """One index for each Python worker, kept between its tasks."""
    return PassageIndex(items.value)


def _find_in(rows: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(sent)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in portions(texts):
                text, window, edits = index.find(texts[a:b])
                # Neighbouring bands may both hold one occurrence; a window counts once a text.
                best = np.lexsort((edits, window, text))
                text, window, edits = text[best], window[best], edits[best]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (window[1:] != window[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b].take(pa.array(text[new])),
                        index.owners.take(pa.array(window[new])),
                        pa.array(np.ones(new.sum(), np.int64)),
                        pa.array(edits[new]),
                        index.shared_by.take(pa.array(window[new])),
                    ],
                    ["doc_id", "item_id", "windows", "edits", "shared_by"],
                )

    return rows.mapInArrow(find, FOUND)
