"""The corpus pipeline's stages: what they keep, and that the last packs all that is left."""

from __future__ import annotations

import corpus_pipeline


def test_stages_only_drop_rows_and_the_last_packs_the_rest(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        kept = stage(spark, docs, small_root)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0
        docs = kept.checkpoint()
    packed = corpus_pipeline.pack(spark, docs, small_root)
    assert packed.select("doc_id").distinct().count() == docs.count()
