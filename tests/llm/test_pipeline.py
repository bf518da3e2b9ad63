"""The corpus pipeline on a small set of documents, and on one with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stages(spark, data_root, tmp_path, which):
    source = os.path.join(data_root, which)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, source).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns + ["epoch"] * (name == "source mix")
        assert 0 < docs.count() <= (n if name != "source mix" else 2 * n)
