"""Every group of equal texts keeps the document with the largest id."""

from __future__ import annotations

import hashlib

import pytest

from tillflow.llm.exact_copies import exact_copies

TEXTS = ["Same", "same", "SAME", "É", "é", None, "", " ", "x" * 100_000, "X" * 100_000, "one"]


@pytest.mark.parametrize("partitions", [1, 5, 32])
def test_matches_grouping_by_text(spark, partitions):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)] + [(None, "one"), (None, "alone"), (7, "other")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, digest string, home int")
    found = exact_copies(table.repartition(7), partitions).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(-1 if i is None else i)
    expected = []
    for i, text in rows:
        content = (text or "").encode().lower()
        keep = max(groups[content])
        keep = None if keep < 0 else keep
        expected.append((i, keep, len(groups[content]), i == keep, hashlib.sha256(content).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_many_texts_in_a_partition(spark):
    """A partition of more rows than one Arrow batch holds, with copies on both sides of a batch's end."""
    table = spark.range(45_000).selectExpr("id AS doc_id", "CAST(id % 30000 AS STRING) AS text")
    found = exact_copies(table, 1).groupBy("group_size", "kept").count().collect()
    assert {tuple(row) for row in found} == {(1, True, 15_000), (2, True, 15_000), (2, False, 15_000)}
