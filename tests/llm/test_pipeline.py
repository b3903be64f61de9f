"""The corpus pipeline over the small test tables."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages_keep_columns_and_work_on_what_is_left(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("score", F.lit(1)).withColumn("id", F.lit("x"))
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, base), "stage")
        assert docs.columns == columns, name
        assert 0.5 * kept < docs.count() <= kept, name
        kept = docs.count()
    assert docs.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == kept


def test_empty_corpus(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
        assert docs.count() == 0


def test_near_copies_leave_other_texts_of_their_id(spark):
    same, own = "one text that stands twice in the corpus", "another text under the second id"
    docs = spark.createDataFrame([(1, same, "a"), (2, same, "b"), (2, own, "c")], "doc_id long, text string, _text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(tuple(x) for x in kept) == [(1, same, "a"), (2, own, "c")]
