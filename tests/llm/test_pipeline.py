"""The corpus pipeline over the odd tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_empty_input(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), odd).isEmpty(), name


def test_run_packs_what_the_stages_keep(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    documents = {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    assert 0 < packed.count() and {r.doc_id for r in packed.select("doc_id").collect()} <= documents
