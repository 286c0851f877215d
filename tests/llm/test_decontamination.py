"""Benchmark items in documents, and the whole corpus pipeline."""

import random

from tillroll.llm.batches import read_table


def test_pipeline_keeps_clean_documents_whole(spark, tiny):
    import corpus_pipeline

    docs = read_table(spark, tiny, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {row.doc_id for row in docs.collect()}
        docs = stage(spark, docs, tiny)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = {row.doc_id for row in docs.collect()}
        assert kept <= before and len(kept) > 0.7 * len(before)
    result = corpus_pipeline.run(spark, tiny)
    assert {row.doc_id for row in result.collect()} == {row.doc_id for row in docs.collect()}
