"""Storm events against a walk over all pairs of reports, and connected components of awkward graphs."""

import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hailgrid.operators.components import connected_components
from hailgrid.operators.spatial import build_index, tract_edges
from hailgrid.plans import season, storms
from hailgrid.plans.context import HailContext
from tests.conftest import assert_same_rows, tables_dir


def smallest_reachable(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_components(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1700))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(5, 5000 + i) for i in range(500)] + [(i, i) for i in range(3)] + [(7, 8), (8, 7), (7, 8)]
    pairs += [(rng.randrange(6000, 7000), rng.randrange(6000, 7000)) for _ in range(700)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    want = smallest_reachable([p for p in pairs if p[0] != p[1]])
    assert {r.id: r.component for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_events_equal_all_pairs(spark, data_root, name):
    folder = tables_dir(data_root, name)
    reports = HailContext(spark, folder).first_reports().toPandas()
    inside = season.join_reports_to_tracts(spark, folder).select("Lon", "Lat", "GEOID").distinct().toPandas()
    tract = {(r.Lon, r.Lat): r.GEOID for r in inside.itertuples()}
    buckets = spark.read.parquet(f"{folder}/ownership.parquet").toPandas().set_index("tract_geoid")
    households = buckets.select_dtypes("number").fillna(0).sum(axis=1).groupby(level=0).sum()
    good = reports.Time.str.fullmatch("[0-9]{1,4}")
    reports = reports[good].assign(t=reports.Time[good].str.zfill(4).astype(int))
    reports = reports[(reports.t // 100 < 24) & (reports.t % 100 < 60)]
    reports["minute"] = (reports.t // 100 * 60 + reports.t % 100 + 720) % 1440
    rows = []
    for day, r in reports.groupby("report_day"):
        r = r.reset_index(drop=True)
        x, y = (np.copysign(np.floor(np.abs(v * 100) + 0.5), v) for v in (r.Lon.to_numpy(), r.Lat.to_numpy()))
        t = r.minute.to_numpy()
        near = (abs(x[:, None] - x) <= 10) & (abs(y[:, None] - y) <= 10) & (abs(t[:, None] - t) <= 30)
        events = defaultdict(list)
        for i, e in smallest_reachable(np.argwhere(near).tolist()).items():
            events[e].append(i)
        for members in events.values():
            m = r.loc[members]
            hit = {tract[p] for p in zip(m.Lon, m.Lat) if p in tract}
            sizes = m.Size[m.Size > 0]
            rows.append((day, m.minute.min(), m.minute.max(), m.Lat.min(), m.Lat.max(), m.Lon.min(), m.Lon.max(), len(m),
                         sizes.max() if len(sizes) else None, len(hit), sum(int(households.get(g, 0)) for g in hit)))
    got = storms.storm_event_exposure(spark, folder).toPandas()
    assert len(rows) > 20
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns, dtype=object))


def test_a_long_storm_over_one_place_is_one_chain(spark, data_root):
    """Reports every half hour of a day: one row meets the neighbours, not one for each half hour."""
    ctx = HailContext(spark, tables_dir(data_root, "sf0.001"))
    reports = [("2026-06-14", f"{h:02}{m:02}", 100, 40.0 + h / 1000, -95.0) for h in range(24) for m in (0, 30)] + [("2026-06-14", "1200", 100, 42.0, -95.0)]
    rows = spark.createDataFrame(reports, "day string, Time string, Size int, Lat double, Lon double").withColumn("report_day", F.col("day").cast("date"))
    ctx.first_reports = lambda: rows
    assert sorted(r.reports for r in storms.hail_chains(ctx).collect()) == [1, 48]


@pytest.mark.parametrize("name, km", [("sf0.001", 2.0), ("odd", 2.0), ("sf0.001", 25.0)])
def test_near_tracts_equal_all_edges(spark, data_root, name, km):
    folder = tables_dir(data_root, name)
    ctx = HailContext(spark, folder)
    reports = ctx.first_reports().toPandas()
    inside = season.join_reports_to_tracts(spark, folder).select("Lon", "Lat", "GEOID").distinct().toPandas()
    inside = set(inside.itertuples(index=False, name=None))
    edges = tract_edges(ctx.kept).toPandas()
    tracts = [(g, e.STATEFP.iloc[0], e[["x1", "y1", "x2", "y2"]].to_numpy().T) for g, e in edges.groupby("GEOID")]
    west, south, east, north = (np.array([f(e[k]) for _, _, e in tracts]) for k, f in ((0, np.min), (1, np.min), (0, np.max), (1, np.max)))
    at = defaultdict(list)
    for (lon, lat), rows in reports.groupby(["Lon", "Lat"]):
        across = 111.32 * np.cos(np.radians(lat))
        margin = km / across * 1.01
        for i in np.flatnonzero((west < lon + margin) & (east > lon - margin) & (south < lat + margin) & (north > lat - margin)):
            geoid, state, (x1, y1, x2, y2) = tracts[i]
            ax, ay, bx, by = (x1 - lon) * across, (y1 - lat) * 111.32, (x2 - lon) * across, (y2 - lat) * 111.32
            along = np.clip(-(ax * (bx - ax) + ay * (by - ay)) / ((bx - ax) ** 2 + (by - ay) ** 2), 0, 1)
            within = (lon, lat, geoid) in inside
            distance = 0 if within else np.hypot(ax + along * (bx - ax), ay + along * (by - ay)).min()
            if distance <= km:
                for r in rows.itertuples():
                    at[r.report_day, geoid, state].append((within, distance, r.Size if r.Size > 0 else None))
    want = [(*key, len(r), sum(w for w, _, _ in r), round(min(d for _, d, _ in r), 2), max((s for _, _, s in r if s), default=None)) for key, r in at.items()]
    got = storms.tracts_near_hail(spark, folder, km).toPandas()
    assert len(want) > 20
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns, dtype=object))
    counts = season.daily_tract_report_counts(spark, folder).toPandas()
    assert_same_rows(got[got.reports_inside > 0][["report_day", "GEOID", "STATEFP", "reports_inside"]].rename(columns={"reports_inside": "reports"}), counts)


def test_near_meets_few_cells_when_tracts_are_small(spark):
    """Two tiny tracts far apart: between them lie 19 million grid cells, all within reach of every position."""
    corners = {"a": (0.0, 0.0), "b": (1.0, 1.0)}
    tracts = spark.createDataFrame(
        [(g, "31", [[[[x, y], [x + 0.001, y], [x + 0.001, y + 0.001], [x, y + 0.001], [x, y]]]]) for g, (x, y) in corners.items()],
        "GEOID string, STATEFP string, geometry array<array<array<array<double>>>>")
    positions = [(day, 0.5, i / 100) for i in range(100) for day in (1, 2)]
    points = spark.createDataFrame(positions, "day int, Lon double, Lat double")
    got = build_index(tracts, cell_size=2.0 ** -12).near(points, 200.0).toPandas()
    assert len(got) == 400
    for r in got.itertuples():
        x, y = corners[r.GEOID]
        across = (max(x - r.Lon, r.Lon - x - 0.001, 0)) * 111.32 * np.cos(np.radians(r.Lat))
        assert r.km == pytest.approx(np.hypot(across, max(y - r.Lat, r.Lat - y - 0.001, 0) * 111.32))
