"""The pipeline's stages take effect one after the other, on ordinary and on odd tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages(spark, data_root, name):
    path = os.path.join(data_root, name)
    given = spark.read.parquet(f"{path}/documents.parquet")
    kept = corpus_pipeline.run(spark, path)
    assert kept.columns == [*given.columns, "token_ids", "decoded_chars"]
    rows = kept.collect()
    assert 0.3 * given.count() < len(rows) < given.count()
    assert all(r.decoded_chars == len(r.text or "") for r in rows)
    items = [r.text for r in spark.read.parquet(f"{path}/benchmark.parquet").collect() if r.text]
    assert not any(item in (r.text or "") for r in rows for item in items)
