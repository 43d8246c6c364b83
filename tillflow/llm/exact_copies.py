"""Exact duplicates: every document learns which of its copies stays.

Texts are equal if they are identical once A to Z are lower-cased.

1. Each input partition sorts its texts' digests into a run, with one row for each
   digest: the identifier that stays and the number of copies.
2. Partitions are numbered with ``k`` bits. In each round, those whose numbers differ
   only in the next few bits exchange their runs: a row moves to the partition that has
   its digest's bits there. Each merges the sorted rows that it gets and again keeps one
   for each digest.
3. After the last round all bits are the digest's, so every digest has one row, and no
   partition ever held more than its share. A text that fills a third of the corpus
   counts once for each partition.
4. Answers return to the partitions that a digest came from, then to the documents there.

Rows are merged only if all 256 bits of their SHA-256 digests agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hashed_words import slices
from tillflow.llm.storage import stored

#: Bits settled in a round: eight runs are merged at once.
ROUND_BITS = 3
#: Stands for a null id, which is smaller than all others.
NO_ID = -(1 << 63)


def digests(documents: DataFrame) -> DataFrame:
    """The SHA-256 digest of each folded text (doc_id, text), and its first four bytes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = compute.ascii_lower(batch["text"].fill_null("")).to_pylist()
                found = [hashlib.sha256(text.encode()).digest() for text in texts]
                lead = np.frombuffer(b"".join(found), ">u4")[::8].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(lead), pa.array(found, pa.binary())],
                    ["doc_id", "lead", "digest"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    return texts.mapInArrow(hashed, "doc_id long, lead long, digest binary")


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest of a sorted run: the largest id and all copies."""
    last: list[pa.RecordBatch] = []  # the digest that the next batch may go on with
    for batch in batches:
        if not batch.num_rows:
            continue
        run = pa.Table.from_batches([*last, batch]).combine_chunks()
        digest = run["digest"]
        changes = compute.not_equal(digest[1:], digest[:-1]).to_numpy()
        first = np.flatnonzero(np.concatenate([[True], changes]))
        merged = run.take(first)
        for name, reduce in (("keep_id", np.maximum), ("copies", np.add)):
            # The field stays as it is: batches that differ in whether a column may be null don't join.
            place = merged.schema.get_field_index(name)
            values = pa.array(reduce.reduceat(run[name].to_numpy(), first))
            merged = merged.set_column(place, merged.schema.field(place), values)
        rows = merged.combine_chunks().to_batches()[0]
        yield rows[:-1]
        last = [rows[-1:]]
    yield from last


def exact_copies(documents: DataFrame, least_partitions: int | None = None) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id.

    ``documents`` has (doc_id, text); a null text is an empty one. Returns for each row
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the folded text's digest,
    ``text_sha256``. A null id is the smallest; rows that share the largest id all stay.
    ``least_partitions`` is by default the session's number of shuffle partitions.
    """
    spark = documents.sparkSession
    wanted = least_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (wanted - 1).bit_length())
    home = F.spark_partition_id() % (1 << bits)
    own = stored(digests(documents).withColumn("home", home), "digests")

    known = F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id")
    runs = own.select("lead", "digest", known, F.lit(1).cast("long").alias("copies"), "home")
    runs = runs.repartitionById(1 << bits, F.col("home")).sortWithinPartitions("digest")
    runs = runs.mapInArrow(merge_equal, runs.schema)
    homes = runs = stored(runs, "runs")
    for low in range(0, bits, ROUND_BITS):
        settled = (1 << min(bits, low + ROUND_BITS)) - (1 << low)
        place = F.col("home").bitwiseAND(~settled).bitwiseOR(F.col("lead").bitwiseAND(settled).cast("int"))
        runs = runs.withColumn("home", place)
        runs = runs.repartitionById(1 << bits, F.col("home")).sortWithinPartitions("digest")
        runs = runs.mapInArrow(merge_equal, runs.schema)

    groups = runs.filter("copies > 1").select("digest", "keep_id", F.col("copies").alias("group_size"))
    answers = homes.select("digest", "home").join(groups, "digest")
    found = own.join(answers, ["digest", "home"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.nullif("keep_id", F.lit(NO_ID)))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
