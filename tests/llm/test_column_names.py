"""Columns of the caller's table stay as they are, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from hailgrid.llm import decontamination, near_duplicates, personal_data, repeated_passages, toxicity

NAMES = ["key", "Spans", "scores", "kept", "_key", "_toxicity", "meta.id", "a`b", "class", "term", "digest"]


@pytest.mark.parametrize("operator", [
    near_duplicates.keep_one, personal_data.replace_personal_data, repeated_passages.remove_repeats,
    lambda docs: toxicity.drop_toxic(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))),
    lambda docs: decontamination.drop_contaminated(docs, docs.select(F.lit(1).alias("item_id"), F.lit("not held by any of them").alias("text"))),
])
def test_other_columns(spark, operator):
    docs = spark.createDataFrame([(1, "some words to keep"), (2, None)], "doc_id long, text string") \
        .select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES])
    got = operator(docs)
    assert [c for c in got.columns if c not in ("text", "n_words", "n_removed")] == ["doc_id", *NAMES]
    place = got.columns.index(NAMES[0])
    assert {(r[0], *r[place:place + len(NAMES)]) for r in got.collect()} == {(i, *[f"{name}{i}" for name in NAMES]) for i in (1, 2)}
