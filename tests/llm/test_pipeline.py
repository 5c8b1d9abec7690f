"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import corpus_pipeline
import pytest
from corpus_rows import no_documents, odd_documents


def test_every_stage_takes_effect(spark, mid_dir, tmp_path):
    docs = first = spark.read.parquet(f"{mid_dir}/documents.parquet")
    left = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, mid_dir).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        left.append(docs.count())
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.dtypes == first.dtypes
    assert left[0] > left[1] > left[2] == left[3] > left[4] == left[5] > 0
    assert docs.where("size(token_ids) > 0").count() > 0


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_stages_on_odd_documents(spark, make, mid_dir):
    docs = make(spark)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, mid_dir)
        assert found.count() <= docs.count(), name
        assert name == "tokens" or found.dtypes == docs.dtypes
