"""The corpus pipeline on the smallest table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf001):
    docs = corpus_pipeline.documents(spark, sf001)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
