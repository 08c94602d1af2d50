"""A hand-made map of eight tracts and thirteen reports that tells the scoring variants apart.

Tracts A-C are in Kansas (B has a hole, C two parts), D-E water tracts in
Iowa sharing a border, F a water tract in Nebraska, G and H in Missouri
where H lies east of the longitude cut-off.  Reports hit interiors, a
shared border, the outer outline, a hole, and carry a missing coordinate.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hailgrid.operators.scoring import rank_positive, score_day
from hailgrid.operators.spatial import build_index, covered_all, covered_subset, covering_states
from hailgrid.operators.tracts import kept_tracts
from hailgrid.sources.reports import first_delivery_reports
from hailgrid.sources.tables import HAIL_REPORTS, INCOME, OWNERSHIP, REGIONS, REPORT_FILES, TRACTS

INF = float("inf")


def box(w, s, e, n, clockwise=False):
    w, s, e, n = float(w), float(s), float(e), float(n)
    ring = [[w, s], [e, s], [e, n], [w, n], [w, s]]
    return ring[::-1] if clockwise else ring


TRACT_SPECS = {
    # name: (GEOID, parts, ALAND, households or None)
    "A": ("20001000100", [[box(-98, 38, -97, 39)]], 3_000_000, 100),
    "B": ("20001000200", [[box(-97, 38, -96, 39), box(-96.75, 38.25, -96.25, 38.75, True)]], 8_000_000, 1),
    "C": ("20001000300", [[box(-100, 38, -99.5, 39)], [box(-99.25, 38, -99, 39)]], 2_000_000, None),
    "D": ("19001990000", [[box(-94, 42, -93, 43)]], 0, 10),
    "E": ("19001990001", [[box(-93, 42, -92, 43, True)]], 0, 0),
    "F": ("31001990000", [[box(-100, 41, -99, 42)]], 0, 5),
    "G": ("29001000100", [[box(-93.8, 38, -92.8, 39)]], 1_000_000, 50),
    "H": ("29001000200", [[box(-92.8, 38, -91.8, 39)]], 1_000_000, 50),
}

REPORT_POINTS = [(-97.5, 38.5), (-97.5, 38.5), (-97.25, 38.75), (-97.0, 38.5), (-98.0, 38.5), (-96.5, 38.5),
                 (-96.1, 38.5), (-99.1, 38.5), (-93.5, 42.5), (-92.5, 42.5), (-93.0, 38.5), (-92.5, 38.5),
                 (-97.5, None)]


def build_golden(spark) -> dict:
    """The golden tables as DataFrames: regions, tracts, ownership, income, files, reports."""
    regions = spark.createDataFrame([("19", "IA", "Iowa", None), ("20", "KS", "Kansas", None),
                                     ("29", "MO", "Missouri", -92.3), ("31", "NE", "Nebraska", None)], REGIONS)
    tract_rows, own_rows = [], []
    for name, (geoid, parts, aland, hh) in TRACT_SPECS.items():
        first = parts[0][0]
        lon = (first[0][0] + first[1][0]) / 2
        intptlon = "-092.3000000" if name == "H" else f"{lon:+.7f}"
        tract_rows.append((geoid[:2], geoid[2:5], geoid[5:], geoid, "1400000US" + geoid, name, name,
                           "G5020", "S", aland, 0, "+38.5000000", intptlon, parts, 4269))
        if hh is not None:
            own_rows.append((geoid, hh) + (None,) * 7)
    tracts = spark.createDataFrame(tract_rows, TRACTS)
    ownership = spark.createDataFrame(own_rows, OWNERSHIP)
    income = spark.createDataFrame([(g, g[:2], g[2:5], 20000.0, 40000.0, 1000)
                                    for g, *_ in TRACT_SPECS.values()], INCOME)
    files = spark.createDataFrame([(1, "KAAA", "2026-06-14.csv", dt.datetime(2026, 6, 15, 13, 0), "filtered",
                                    None, "Time,Size,Location,County,State,Lat,Lon,Comments")], REPORT_FILES)
    reports = spark.createDataFrame([(1, f"{1200 + i:04d}", 100, f"place {i + 1}", "Marwick", "KS", lat, lon, None)
                                     for i, (lon, lat) in enumerate(REPORT_POINTS)], HAIL_REPORTS)
    return dict(regions=regions, tracts=tracts, ownership=ownership, income=income, files=files,
                reports=reports)


@pytest.fixture(scope="module")
def golden(spark):
    return build_golden(spark)


def _scores(golden, variant):
    g = golden
    kept = kept_tracts(g["tracts"], g["regions"])
    index = build_index(kept.select("GEOID", "STATEFP", "geometry"))
    day = first_delivery_reports(g["files"], g["reports"], "2026-06-14")
    income = g["income"] if variant == "per_state" else None
    scored = score_day(index, g["tracts"], g["regions"], g["ownership"], income, day, variant)
    names = {v[0]: k for k, v in TRACT_SPECS.items()}
    return {names[r["GEOID"]]: (r["car_ownership_density"], r["hail_reports"], r["hail_risk_score"])
            for r in scored.collect()}, scored


def test_per_state_variant(golden):
    got, _ = _scores(golden, "per_state")
    assert got == {"A": (33.33, 3, 99.99), "B": (0.12, 1, 0.12), "C": (0.0, 1, 0.0), "D": (INF, 1, INF),
                   "E": (0.0, 1, 0.0), "F": (INF, 0, None), "G": (50.0, 1, 50.0)}


def test_combined_variant(golden):
    got, scored = _scores(golden, "combined")
    assert got == {"A": (33.333333333333336, 3, 100.0), "B": (0.125, 1, 0.125), "C": (0.0, 1, 0.0),
                   "D": (INF, 1, INF), "F": (INF, 0, None), "G": (50.0, 1, 50.0)}
    names = {v[0]: k for k, v in TRACT_SPECS.items()}
    assert [names[r["GEOID"]] for r in rank_positive(scored).collect()] == ["D", "A", "G", "B"]


def test_finite_variant(golden):
    got, scored = _scores(golden, "finite")
    assert got == {"A": (33.333333333333336, 3, 100.0), "B": (0.125, 1, 0.125), "C": (0.0, 1, 0.0),
                   "G": (50.0, 1, 50.0)}
    names = {v[0]: k for k, v in TRACT_SPECS.items()}
    assert [names[r["GEOID"]] for r in rank_positive(scored).collect()] == ["A", "G", "B"]


def _covered(golden, keep):
    g = golden
    kept = kept_tracts(g["tracts"], g["regions"]).where(F.col("NAME").isin(keep))
    index = build_index(kept.select("GEOID", "STATEFP", "geometry"), with_outline=True)
    pts = g["reports"].where(F.col("Lat").isNotNull())
    c = index.classify(pts)
    all_cov = sorted(int(r["Location"].split()[1]) for r in c.where(covered_all()).collect())
    per_state = sorted(int(r["Location"].split()[1])
                       for r in c.where(F.size(covering_states()) > 0).collect())
    return all_cov, per_state


def test_coverage_of_kept_tracts(golden):
    all_cov, per_state = _covered(golden, list("ABCDEFG"))
    assert per_state == [1, 2, 3, 4, 7, 8, 9, 10, 11]
    assert all_cov == [1, 2, 3, 4, 7, 8, 9, 10, 11]


def test_coverage_without_dropped_tracts(golden):
    all_cov, _ = _covered(golden, list("ABCDFG"))
    assert all_cov == [1, 2, 3, 4, 7, 8, 9, 11]
    all_cov, _ = _covered(golden, list("ABCG"))
    assert all_cov == [1, 2, 3, 4, 7, 8, 11]


def test_subset_coverage_matches_coverage_of_the_subset_alone(golden):
    g = golden
    kept = kept_tracts(g["tracts"], g["regions"]) \
        .withColumn("in_subset", F.col("NAME") != "E").select("GEOID", "STATEFP", "geometry", "in_subset")
    index = build_index(kept, with_outline=True)
    c = index.classify(g["reports"].where(F.col("Lat").isNotNull()))
    subset = sorted(int(r["Location"].split()[1]) for r in c.where(covered_subset()).collect())
    everything = sorted(int(r["Location"].split()[1]) for r in c.where(covered_all()).collect())
    assert subset == [1, 2, 3, 4, 7, 8, 9, 11]
    assert everything == [1, 2, 3, 4, 7, 8, 9, 10, 11]


@pytest.mark.parametrize("cell_size", [0.0625, 0.5, 4.0])
def test_results_do_not_depend_on_cell_size(golden, cell_size):
    g = golden
    kept = kept_tracts(g["tracts"], g["regions"]).select("GEOID", "STATEFP", "geometry")
    located = build_index(kept, cell_size=cell_size).locate(g["reports"].where(F.col("Lat").isNotNull()))
    names = {v[0]: k for k, v in TRACT_SPECS.items()}
    got = sorted((int(r["Location"].split()[1]), names[r["GEOID"]]) for r in located.collect())
    assert got == [(1, "A"), (2, "A"), (3, "A"), (7, "B"), (8, "C"), (9, "D"), (10, "E"), (11, "G")]
