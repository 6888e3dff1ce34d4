"""The pipeline's stages on odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = corpus_pipeline.stored(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert 0 < kept.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_run(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
