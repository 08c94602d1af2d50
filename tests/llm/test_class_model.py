"""Counts and base scores against plain Python; the class model against single words on unseen texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailgrid.llm import class_model as m


def test_exchange_finds_words_that_stand_alike():
    # Units 1-4 follow units 5-8 and the other way round; 0 is the end.
    follows = np.zeros((9, 9))
    follows[1:5, 5:9] = follows[5:9, 1:5] = 50
    follows[0, 1:5] = follows[5:9, 0] = 5
    own = m.exchange_classes(follows, classes=3)
    assert own[0] == 0 and len(set(own[1:5])) == len(set(own[5:9])) == 1 and own[1] != own[5]


def test_against_plain_counts(spark, data_root):
    odd = [(1, None), (2, ""), (3, "A b\x0bÄ\x1cä  a"), (3, "A b\x0bÄ\x1cä  a"), (None, "b b new"), (16, "word " * 300_000)]
    docs = spark.createDataFrame(odd + [(i, f"w{i % 7} w{i % 5} common") for i in range(20, 60)], "doc_id long, text string")
    held = F.col("doc_id") % 7 == 2
    got = sorted(map(tuple, m.score_corpus(docs, held).collect()), key=str)
    rows = docs.collect()
    seen = Counter(w for r in rows if r.doc_id is None or r.doc_id % 7 != 2 for w in m.text_words(r.text))
    total, words = sum(seen.values()), len(seen)
    want = []
    for r in rows:
        tokens = m.text_words(r.text)
        want.append((r.doc_id, r.doc_id is not None and r.doc_id % 7 == 2, len(tokens), sum(seen[t] > 0 for t in tokens), total,
                     pytest.approx(sum(math.log10((seen[t] + 1) / (total + words + 1)) for t in tokens))))
    assert [g[:6] for g in got] == sorted(want, key=lambda w: str(w[:5]))
    assert all(g[6] < 0 for g in got)
    assert m.score_corpus(docs.limit(0), held).count() == 0


def test_classes_predict_unseen_texts_better_than_single_words(spark, data_root):
    scores = m.document_scores(spark, os.path.join(data_root, "sf0.1"))
    total = scores.where("held_out").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert total[1] > total[0] + 0.05 * total[2]
