"""Pack token sequences into fixed-size training sequences: best-two-fit.

Documents longer than a sequence are cut; every other one stays whole. Each
sequence is first filled greedily with the longest piece that still fits. If a
gap remains, its shortest piece is exchanged for two unpacked pieces that fill
the widened gap more tightly. A piece that fills a sequence needs no search. The
others are packed in blocks of some thousand, far more than one sequence holds, so a
block wastes at most part of its last one.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.encoding import encoder, portions
from tillflow.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short of ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def pieces(documents: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's token pieces, with a checksum of each one's ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            texts = texts.to_pylist()
            rows = []
            for a, b in portions(texts):
                encoded = encoder(definition).encode([text or "" for text in texts[a:b]])
                for doc_id, tokens in zip(ids[a:b], encoded, strict=True):
                    tokens += end
                    for i, (start, length) in enumerate(cut(len(tokens) // 4, capacity)):
                        crc = zlib.crc32(memoryview(tokens)[4 * start : 4 * (start + length)])
                        rows.append((doc_id, i, start, length, crc))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(column, kind)
                        for column, kind in zip(
                            zip(*rows, strict=True),
                            (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()),
                            strict=True,
                        )
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece; lengths are from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    after = np.cumsum(left)  # pieces of one length lie together in ``order``; taken from the end
    sizes = np.arange(capacity + 1)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    at_most = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    def take(size: int, by: int = -1) -> None:
        nonlocal at_most
        left[size] += by
        if left[size] == 0 or (by > 0 and left[size] == 1):
            at_most = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    number = 0
    while at_most[capacity]:
        chosen, gap = [], capacity
        while size := int(at_most[gap]):
            take(size)
            chosen.append(size)
            gap -= size
        if gap and len(chosen) > 1:
            room = gap + chosen[-1]  # the last one chosen is the shortest
            one = np.flatnonzero(left[: room + 1])
            two = at_most[room - one]
            short = (two == one) & (left[one] < 2)
            two[short] = at_most[np.maximum(one[short] - 1, 0)]
            total = np.where(two > 0, one + two, 0)
            if len(total) and total.max() > chosen[-1]:
                best = int(total.argmax())
                take(chosen.pop(), 1)
                for size in (int(one[best]), int(two[best])):
                    take(size)
                    chosen.append(size)
        place = 0
        for size in chosen:
            after[size] -= 1
            piece = order[after[size]]
            sequence[piece], offset[piece] = number, place
            place += size
        number += 1
    return sequence, offset


def pack(
    documents: DataFrame,
    definition: str,
    end_id: int,
    capacity: int = 1024,
    block_pieces: int = 10_000,
) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: where it starts in its document, its length,
    the CRC-32 of its ids, its sequence and its offset there. Null and empty
    texts are the end token alone. Repeated rows and ids are packed each.
    """
    found = stored(pieces(documents, definition, end_id, capacity), "pieces")
    short = found.filter(F.col("length") < capacity)
    blocks = short.count() // block_pieces + 1
    block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
        number, offset = best_two_fit(table["length"].to_numpy(), capacity)
        number = number * blocks + table["block"][0].as_py()
        return (
            table.drop_columns(["block"])
            .append_column("sequence_id", pa.array(number))
            .append_column("offset", pa.array(offset))
        )

    # Sequences of one full piece have negative numbers, all others positive ones.
    full = found.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return short.withColumn("block", block).groupBy("block").applyInArrow(fill, PACKED).unionAll(full)
