"""The corpus stages one after another."""

import importlib


def test_stages_keep_the_documents_columns(spark, odd_dir):
    pipeline = importlib.import_module("corpus_pipeline")
    docs = pipeline.read_documents(spark, odd_dir)
    columns, left = docs.columns, docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == left
