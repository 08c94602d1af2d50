"""Property checks of the grid join against a plain-Python exact evaluation.

Tracts are random rectangles cut from a grid, so neighbours share vertices
and never overlap; some have holes, some run clockwise.  Points are drawn on
grid lines, corners, inside cells and at random, so borders and corners are
hit often.  The brute force uses exact rationals for every edge.
"""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hailgrid.operators.spatial import build_index, covered_all

STEP = 0.25


def _tracts(rng: random.Random):
    """A 6 x 4 grid of cells grouped into rectangles; every cell border carries shared vertices."""
    cols, rows = 6, 4
    owner = {}
    tracts = []
    for y in range(rows):
        for x in range(cols):
            if (x, y) in owner:
                continue
            w = 1
            while x + w < cols and (x + w, y) not in owner and rng.random() < 0.4:
                w += 1
            for dx in range(w):
                owner[(x + dx, y)] = len(tracts)
            tracts.append((x, y, w))
    out = []
    for i, (x, y, w) in enumerate(tracts):
        x0, y0 = -100 + x * STEP, 40 + y * STEP
        # Vertices at every cell corner along the border, so neighbours share them.
        bottom = [[x0 + k * STEP, y0] for k in range(w + 1)]
        top = [[x0 + k * STEP, y0 + STEP] for k in range(w, -1, -1)]
        shell = bottom + top + [[x0, y0]]
        if rng.random() < 0.3:
            shell = shell[::-1]
        rings = [shell]
        if w >= 2 and rng.random() < 0.5:
            h0, h1 = x0 + STEP / 4, x0 + STEP * 3 / 4
            rings.append([[h0, y0 + STEP / 4], [h0, y0 + 3 * STEP / 4], [h1, y0 + 3 * STEP / 4],
                          [h1, y0 + STEP / 4], [h0, y0 + STEP / 4]])
        out.append((f"{i:011d}", "20", [rings]))
    return out


def _points(rng: random.Random, n: int):
    pts = []
    for _ in range(n):
        kind = rng.random()
        gx, gy = rng.randint(-1, 25), rng.randint(-1, 17)
        if kind < 0.3:
            pts.append((-100 + gx * STEP / 4, 40 + gy * STEP / 4))
        elif kind < 0.6:
            pts.append((-100 + gx * STEP / 4, 40 + rng.uniform(-0.1, 1.1)))
        else:
            pts.append((rng.uniform(-100.1, -98.4), rng.uniform(39.9, 41.1)))
    return pts


def _exact(tracts, p):
    px, py = Fraction(p[0]), Fraction(p[1])
    inside, boundary, edge_count = None, False, {}
    for geoid, _, parts in tracts:
        crossings, on = 0, False
        for part in parts:
            for ring in part:
                for a, b in zip(ring, ring[1:]):
                    key = (min(tuple(a), tuple(b)), max(tuple(a), tuple(b)))
                    edge_count[key] = edge_count.get(key, 0) + 1
                    ax, ay, bx, by = map(Fraction, (a[0], a[1], b[0], b[1]))
                    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
                    if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                        on = True
                    if (ay > py) != (by > py) and cross != 0 and (cross > 0) == (by > ay):
                        crossings += 1
        if on:
            boundary = True
        elif crossings % 2:
            inside = geoid
    on_outline = False
    for (a, b), n in edge_count.items():
        if n != 1:
            continue
        ax, ay, bx, by = map(Fraction, (a[0], a[1], b[0], b[1]))
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            on_outline = True
    return inside, inside is not None or (boundary and not on_outline)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_join_matches_exact_brute_force(spark, seed):
    rng = random.Random(seed)
    tracts = _tracts(rng)
    pts = _points(rng, 300)
    tdf = spark.createDataFrame(tracts, "GEOID string, STATEFP string, geometry array<array<array<array<double>>>>")
    pdf = spark.createDataFrame(pts, "Lon double, Lat double").repartition(7)
    for cell in (None, 0.0625):
        index = build_index(tdf, with_outline=True, cell_size=cell)
        got = {(r["Lon"], r["Lat"]): (r["g"], r["cov"])
               for r in index.classify(pdf).select("Lon", "Lat", F.col("_loc.g").alias("g"),
                                                   covered_all().alias("cov")).collect()}
        rows = {(r["Lon"], r["Lat"]): (r["_loc"]["g"], r["_loc"]["g"] is not None)
                for r in index.classify_rows(pdf).collect()}
        for p in pts:
            assert got[p] == _exact(tracts, p), p
            assert rows[p][0] == got[p][0], p


def test_shuffle_paths_give_the_same_answers(spark):
    """The paths used when the index or the classified positions are too big to broadcast."""
    rng = random.Random(11)
    tracts = _tracts(rng)
    pts = _points(rng, 200)
    tdf = spark.createDataFrame(tracts, "GEOID string, STATEFP string, geometry array<array<array<array<double>>>>")
    pdf = spark.createDataFrame(pts, "Lon double, Lat double").repartition(5)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        index = build_index(tdf, with_outline=True, broadcast_limit_bytes=0)
        assert not index.broadcast
        classified = index.classify(pdf)
        plan = classified._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        got = {(r["Lon"], r["Lat"]): (r["g"], r["cov"])
               for r in classified.select("Lon", "Lat", F.col("_loc.g").alias("g"),
                                          covered_all().alias("cov")).collect()}
        rows = {(r["Lon"], r["Lat"]): r["_loc"]["g"]
                for r in index.classify_rows(pdf, broadcast_limit_rows=0).collect()}
        for p in pts:
            assert got[p] == _exact(tracts, p), p
            assert rows[p] == got[p][0], p
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
