"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

1. Each document's distinct word shingles give MinHash samples. Samples are
   grouped in bands, and folded into an odd sketch: a bitmap in which each sample
   flips one bit. The number of bits in which two sketches differ estimates high
   similarities precisely.
2. Documents with equal shingle sets become one class; one of them stands for it.
3. Classes that share a band belong to one family. A large family is cut into
   blocks, and each pair of blocks is compared in a task of its own.
4. There, sketches pick the pairs that may be similar enough, the most similar
   first, and the full sets confirm them. Pairs that earlier links already connect
   add nothing to the groups and are skipped.
5. Confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.hashed_words import mix, shingles, slices, word_hashes
from tillflow.llm.storage import stored

ROWS, BANDS = 6, 48  # a pair of similarity 0.8 shares no band once in two million times
SKETCH_BITS = 1024
#: How far a sketch's estimate may lie below the truth: five standard deviations.
MARGIN = 0.12
SIGNED = "doc_id long, n_shingles long, set_hash long, bands array<long>, sketch binary"

_random = np.random.default_rng(1)
_FACTORS = _random.integers(0, 1 << 32, ROWS * BANDS, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, ROWS * BANDS, np.uint32)


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """The least of a set's values under each of the sampling functions."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):
        part = (short[start : start + 512, None] ^ _SHIFTS) * _FACTORS
        low = np.minimum(low, part.min(0))
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key for each band of each document, from its rows of samples."""
    grouped = samples.reshape(len(samples), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + grouped[:, :, row])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each document a bitmap of the samples' parities."""
    order = np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)
    bits = mix(samples.astype(np.uint64) | order) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(samples))[:, None] * SKETCH_BITS
    flips = np.bincount((rows + bits.astype(np.int64)).ravel(), minlength=samples.shape[0] * SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool).reshape(len(samples), SKETCH_BITS), axis=1)


def similarity(different: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of two sets whose sketches differ in so many bits."""
    rest = np.maximum(1 - 2 * different / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * ROWS * BANDS) * np.log(rest)


def sign(documents: DataFrame, size: int) -> DataFrame:
    """Shingle count, a hash of the whole set, band keys and sketch of each (doc_id, text)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words, first = word_hashes(batch["text"])
                sets = [shingles(words[a:b], size) for a, b in zip(first, first[1:])]
                counts = np.array([len(s) for s in sets])
                samples = np.stack([minhashes(s) for s in sets])
                keys = pa.array(band_keys(samples).ravel())
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), keys
                )
                set_hash = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array(counts),
                        pa.array(set_hash.view(np.int64)),
                        lists,
                        pa.array([sketch.tobytes() for sketch in odd_sketches(samples)]),
                    ],
                    ["doc_id", "n_shingles", "set_hash", "bands", "sketch"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, SIGNED)


def confirmed_links(
    ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, side: np.ndarray, threshold: int
) -> list[tuple[int, int]]:
    """Links that join all similar documents of two blocks (or of one with itself).

    ``side`` is 0 or 1 by block; documents of one block are compared only if all are
    of it. Similar means ``100 * common >= threshold * all`` distinct shingles.
    """
    signs = np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1
    different = (SKETCH_BITS - signs @ signs.T) / 2
    estimate = np.triu(similarity(different), 1)
    if side.any() and not side.all():
        estimate[side[:, None] == side] = 0
    one, two = np.nonzero(estimate >= threshold / 100 - MARGIN)
    order = np.argsort(-estimate[one, two], kind="stable")
    group, links = np.arange(len(ids)), []
    sizes = np.array([len(s) for s in sets])
    for i, j in zip(one[order], two[order]):
        if group[i] == group[j] or 100 * min(sizes[i], sizes[j]) < threshold * max(sizes[i], sizes[j]):
            continue
        small, large = (i, j) if sizes[i] <= sizes[j] else (j, i)
        at = np.minimum(np.searchsorted(sets[large], sets[small]), sizes[large] - 1)
        common = int((sets[large][at] == sets[small]).sum())
        if 100 * common >= threshold * (sizes[i] + sizes[j] - common):
            group[group == group[j]] = group[i]
            links.append((int(ids[i]), int(ids[j])))
    return links


def near_duplicates(
    documents: DataFrame, size: int = 5, threshold: int = 80, block: int = 256
) -> DataFrame:
    """Group documents (doc_id, text) whose word shingles are similar.

    ``threshold`` is the least Jaccard similarity in per cent, ``size`` the words of
    a shingle. Returns for each row its number of distinct shingles, the smallest
    ``doc_id`` of its group, and whether it is that one. Null, empty and blank texts
    have no shingle and are linked with nothing. Rows that share an id are one
    document with several texts; a row with a null id is never linked.
    """
    signed = stored(sign(documents, size), "signed")
    whole = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = whole.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    leaders = whole.join(
        classes.select("set_hash", "n_shingles", F.col("first").alias("doc_id")),
        ["set_hash", "n_shingles", "doc_id"],
        "left_semi",
    )
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top"))
    stars = banded.join(shared.filter("b < top").drop("top"), "band")
    families = stored(
        components(stars.selectExpr("doc_id AS a", "b")).withColumnRenamed("node", "doc_id"),
        "families",
    )
    links = _compared(documents, leaders, families, size, threshold, block)
    same = whole.join(classes, ["set_hash", "n_shingles"]).selectExpr("doc_id AS a", "first AS b")
    groups = components(links.unionAll(same)).withColumnRenamed("node", "doc_id")
    found = signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _compared(
    documents: DataFrame,
    leaders: DataFrame,
    families: DataFrame,
    size: int,
    threshold: int,
    block: int,
) -> DataFrame:
    """Confirmed links (a, b) within families."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("doc_id") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = (
        families.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            "doc_id",
            "component",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL")
    texts = texts.join(families.select("doc_id"), "doc_id", "left_semi")
    rows = members.join(leaders.select("doc_id", "sketch"), "doc_id").join(texts, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        words, first = word_hashes(table["text"].combine_chunks())
        sets = [shingles(words[a:b], size) for a, b in zip(first, first[1:])]
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8)
        sketches = sketches.reshape(len(ids), -1)
        found = confirmed_links(ids, sets, sketches, table["side"].to_numpy(), threshold)
        return pa.table({k: pa.array([x[i] for x in found], pa.int64()) for i, k in enumerate("ab")})

    return rows.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
