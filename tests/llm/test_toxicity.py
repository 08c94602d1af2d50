"""The chain separates texts that it has not seen, and passes odd rows through."""

import os
import random

from pyspark.sql import functions as F

from hailgrid.llm import toxicity

# Made-up chat: the rude words are placeholders.
PLAIN = [f"plain{i}" for i in range(200)]
RUDE = [f"rude{i}" for i in range(8)]


def rows(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        bad, poor = i % 4 == 0, i % 3 == 0
        words = rng.choices(PLAIN, k=30) + rng.choices(RUDE, k=3) * bad + ["qqq!!", "zz"] * poor
        rng.shuffle(words)
        yield seed * 10_000 + i, " ".join(words), int(not poor), int(bad)


def test_unseen_texts(spark):
    train, test = list(rows(600, 1)), list(rows(200, 2))
    odd = [(90_001, None), (90_002, ""), (90_003, "Plain1 " * 50_000), (None, "plain1")]
    texts = spark.createDataFrame([(i, t, "own") for i, t in [r[:2] for r in train + test] + odd], "doc_id long, text string, p_x string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in train] + [(1, None, 1), (None, 0, 0)], "doc_id long, quality int, toxic int")
    kept = toxicity.drop_toxic(texts, labels)
    assert kept.columns == texts.columns
    left = [r.doc_id for r in kept.collect()]
    assert sorted(map(str, left)) == sorted(map(str, [r[0] for r in train + test if not r[3]] + [o[0] for o in odd]))


def test_without_labels_everything_stays(spark):
    texts = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(texts, labels).count() == 3
    assert toxicity.drop_toxic(texts.limit(0), labels.limit(0)).count() == 0


def test_held_out_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    scored = toxicity.score_toxicity(docs, labels.where(~held)) \
        .join(labels.where(held & (F.col("quality") == 1)), "doc_id")
    hits = {(r.toxic, r.said): r["count"] for r in scored.groupBy("toxic", (F.col("scores")[1] >= 0.5).alias("said")).count().collect()}
    # Three of the four languages have only a few dozen toxic texts here to learn from.
    assert hits[1, True] >= 0.85 * (hits[1, True] + hits.get((1, False), 0))
    assert hits.get((0, True), 0) <= 0.005 * hits[0, False]
