"""Multiprobe hashing against brute force, and exact answers for small and odd tables."""

import os

import numpy as np
import pytest

from hailgrid.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k=10):
    good = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows
            if v is not None and None not in v and np.isfinite(v).all() and any(v) and len(v) == 3}
    return {(q, r + 1): (i, d) for q in queries if q in good for r, (d, i) in enumerate(sorted(
        (float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q)[:k])}


@pytest.mark.parametrize("copies", [0, 300])
def test_small_tables_get_exact_answers(spark, copies):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(40, 3)))]
    rows += [(100, None, ""), (101, [0.0, 0.0, 0.0], ""), (102, [1.0, None, 0.0], ""), (103, [float("nan"), 1.0, 1.0], ""),
             (104, [1.0, 2.0], ""), (105, [], "")]
    rows += [(200 + i, rows[0][1], "copy") for i in range(copies)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbours.nearest(df.where("vec_id % 5 = 0"), df).collect()}
    want = brute_force(rows, range(0, 1000, 5))
    if not copies:
        assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k[0] for k in got} == {k[0] for k in want}
    for r in range(1, 11):
        assert got[0, r] == (want[0, r][0], pytest.approx(want[0, r][1]))


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], "")], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest(df, df).orderBy("query_id").collect()] == \
        [(0, 1, 1, pytest.approx(2**0.5)), (1, 1, 0, pytest.approx(2**0.5))]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_recall_on_embeddings(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    values = np.stack(table.embedding).astype(float)
    got = neighbours.nearest_embeddings(spark, path).toPandas()
    hits = asked = 0
    for q in np.flatnonzero(table.vec_id % 100 == 0):
        apart = np.sqrt(((values - values[q]) ** 2).sum(1))
        apart[q] = np.inf
        best = set(table.vec_id[np.lexsort((table.vec_id, apart))[:10]])
        hits += len(best & set(got.vec_id[got.query_id == table.vec_id[q]]))
        asked += 10
    assert hits / asked >= 0.9
