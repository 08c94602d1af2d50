"""Outline rings of small polygons, and of the tract tables against their outline edges."""

import random
from collections import Counter

import pytest

from hailgrid.operators.outline import closed_rings, union_outline
from hailgrid.operators.spatial import build_index, covered_all
from hailgrid.plans.outline import coverage_rings
from hailgrid.plans.season import dissolve_coverage_outline
from hailgrid.sources.tables import Tables
from tests.conftest import tables_dir

SCHEMA = "scope string, geometry array<array<array<array<double>>>>"


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def rings_of(rows):
    rings = {}
    for r in sorted(rows, key=lambda r: (r.scope, r.ring, r.position)):
        rings.setdefault((r.scope, r.ring, r.is_hole), []).append((r.x, r.y))
    return rings


def test_borders_with_different_corners(spark):
    # One wide box below two narrow ones, which run clockwise; a ring of land around a lake with an island in it.
    rows = [("a", [[box(0., 0., 4., 1.)]]), ("a", [[box(0., 1., 1., 2.)[::-1]]]), ("a", [[box(1., 1., 4., 3.)[::-1]]]),
            ("b", [[box(0., 0., 9., 9.), box(1., 1., 8., 8.)]]), ("b", [[box(3., 3., 4., 4.)]]), ("b", [[box(4., 4., 5., 5.)]]), ("c", [])]
    got = rings_of(closed_rings(union_outline(spark.createDataFrame(rows, SCHEMA))).collect())
    assert got == {
        ("a", 1, False): [(0, 0), (4, 0), (4, 1), (4, 3), (1, 3), (1, 2), (0, 2), (0, 1)],
        ("b", 1, False): [(0, 0), (9, 0), (9, 9), (0, 9)], ("b", 2, True): [(1, 1), (1, 8), (8, 8), (8, 1)],
        ("b", 3, False): [(3, 3), (4, 3), (4, 4), (3, 4)], ("b", 4, False): [(4, 4), (5, 4), (5, 5), (4, 5)]}
    assert closed_rings(union_outline(spark.createDataFrame([], SCHEMA))).count() == 0


def test_random_land(spark):
    """Strips of random squares, each strip one polygon: the land lies left of every ring edge, the sea on the right."""
    rng = random.Random(3)
    land = {(x, y) for x in range(14) for y in range(14) if rng.random() < 0.6}
    rows = []
    for y in range(14):
        x = 0
        while x < 14:
            end = x
            while (end, y) in land and end - x < 5:
                end += 1
            if end > x:
                rows.append(("s", [[box(float(x), float(y), float(end), y + 1.0)]]))
            x = max(end, x + 1)
    got = rings_of(closed_rings(union_outline(spark.createDataFrame(rows, SCHEMA))).collect())
    sides = Counter()
    for ring in got.values():
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            dx, dy = (x2 > x1) - (x2 < x1), (y2 > y1) - (y2 < y1)
            while (x1, y1) != (x2, y2):
                left = (x1 + (dx - dy - 1) / 2, y1 + (dx + dy - 1) / 2)
                sides[left, (left[0] + dy, left[1] - dx)] += 1
                x1, y1 = x1 + dx, y1 + dy
    around = ((1, 0), (-1, 0), (0, 1), (0, -1))
    assert sides == Counter(((x, y), (x + a, y + b)) for x, y in land for a, b in around if (x + a, y + b) not in land)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rings_hold_the_outline_edges(spark, data_root, folder):
    path = tables_dir(data_root, folder)
    t = Tables(spark, path)
    edges = set()
    for (scope, _, _), ring in rings_of(coverage_rings(t.tracts, t.regions).collect()).items():
        edges |= {(scope, *min(a, b), *max(a, b)) for a, b in zip(ring, ring[1:] + ring[:1])}
    assert edges == {tuple(r) for r in dissolve_coverage_outline(spark, path).collect()}


def test_reports_on_a_border_with_different_corners_are_covered(spark):
    tracts = spark.createDataFrame([("1", "01", [[box(0., 0., 4., 1.)]]), ("2", "01", [[box(0., 1., 1., 2.)]]), ("3", "02", [[box(1., 1., 4., 3.)]])],
                                   "GEOID string, STATEFP string, geometry array<array<array<array<double>>>>")
    points = spark.createDataFrame([(0.5, 1.0), (1.0, 1.0), (2.5, 1.0), (4.0, 1.0), (2.0, 0.0)], "Lon double, Lat double")
    found = build_index(tracts, with_outline=True).classify(points).select("Lon", covered_all().alias("covered"), "_loc.os").collect()
    assert {r.Lon: r.covered for r in found} == {0.5: True, 1.0: True, 2.5: True, 4.0: False, 2.0: False}
    assert {r.Lon: set(r.os) for r in found}[2.5] == {"01", "02"}
