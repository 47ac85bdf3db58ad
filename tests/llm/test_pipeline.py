"""Every stage takes what its predecessor kept, and odd or empty tables pass through all of them."""

from __future__ import annotations

import corpus_pipeline


def test_stages_and_odd_rows(spark, odd_dir, odd_documents, empty_dir):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert docs.count() > 0, name
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert ids.count() == docs.count()
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
