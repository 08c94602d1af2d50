"""Exact orientation, ring edges and centroids against plain-Python arithmetic."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailgrid.functions.geometry import centroid, exact_orient_sign_sql, orient_sign_sql, ring_edges_sql


def exact_sign(ax, ay, bx, by, px, py) -> int:
    v = (Fraction(bx) - Fraction(ax)) * (Fraction(py) - Fraction(ay)) \
        - (Fraction(by) - Fraction(ay)) * (Fraction(px) - Fraction(ax))
    return (v > 0) - (v < 0)


def near_degenerate_cases(n: int, seed: int = 7):
    """Points on or within a few ulps of long slanted edges, where a plain cross product fails."""
    rng = random.Random(seed)
    cases = []
    for _ in range(n):
        ax, ay = rng.uniform(-104, -89), rng.uniform(36, 44)
        bx, by = ax + rng.uniform(-2, 2), ay + rng.uniform(-2, 2)
        t = rng.random()
        px, py = ax + t * (bx - ax), ay + t * (by - ay)
        for _ in range(rng.randint(0, 3)):
            px = px + rng.choice([-1, 1]) * 2.0 ** -50
        cases.append((ax, ay, bx, by, px, py))
    cases += [(0.0, 0.0, 1.0, 1.0, 0.5, 0.5), (0.0, 0.0, 3.0, 3.0, 1.0, 1.0),
              (-97.0, 38.0, -97.0, 39.0, -97.0, 38.5), (0.1, 0.2, 0.3, 0.6, 0.2, 0.4)]
    return cases


def test_orientation_is_exact_on_near_degenerate_points(spark):
    cases = near_degenerate_cases(400)
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in ("ax", "ay", "bx", "by", "px", "py")])
    df = spark.createDataFrame(cases, schema)
    got = df.select(F.expr(orient_sign_sql("ax", "ay", "bx", "by", "px", "py")).alias("s"),
                    F.expr(exact_orient_sign_sql("ax", "ay", "bx", "by", "px", "py")).alias("e")).collect()
    expected = [exact_sign(*c) for c in cases]
    assert [r["s"] for r in got] == expected
    assert [r["e"] for r in got] == expected
    assert any(s == 0 for s in expected) and any(s != 0 for s in expected)


def test_ring_edges_close_open_rings_and_skip_zero_length(spark):
    schema = T.StructType([T.StructField("ring", T.ArrayType(T.ArrayType(T.DoubleType())))])
    rings = [([[0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 1.0]],), ([[0.0, 0.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]],),
             ([[5.0, 5.0]],), ([],)]
    out = spark.createDataFrame(rings, schema).select(F.size(F.expr(ring_edges_sql("ring"))).alias("n")).collect()
    assert [r["n"] for r in out] == [3, 3, 0, 0]


def test_centroid_of_square_with_hole_and_two_parts(spark):
    square_with_hole = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                         [[0.0, 0.0], [0.0, 2.0], [2.0, 2.0], [2.0, 0.0], [0.0, 0.0]]]]
    two_parts = [[[[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]],
                 [[[3.0, 0.0], [4.0, 0.0], [4.0, 1.0], [3.0, 1.0], [3.0, 0.0]]]]
    flat = [[[[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [0.0, 0.0]]]]
    schema = T.StructType([T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))))])
    rows = spark.createDataFrame([(square_with_hole,), (two_parts,), (flat,), (None,)], schema) \
        .select(centroid("geometry").alias("c")).collect()
    # Square 16 at (2, 2) minus hole 4 at (1, 1): (32 - 4) / 12.
    assert abs(rows[0]["c"]["x"] - 7 / 3) < 1e-12 and abs(rows[0]["c"]["y"] - 7 / 3) < 1e-12
    assert abs(rows[1]["c"]["x"] - 2.0) < 1e-12 and abs(rows[1]["c"]["y"] - 0.5) < 1e-12
    assert rows[2]["c"] is None and rows[3]["c"] is None
