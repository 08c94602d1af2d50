"""Column builders against plain-Python semantics on small hand-made rows, odd values included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hailgrid.functions.colors import (
    median_income_color, per_capita_income_color, population_density_color, tooltip_text,
    vehicle_density_color,
)
from hailgrid.functions.columns import (
    fill_and_round, hail_risk_score, pad_code, report_day_from_file_name, safe_density, valid_time,
)

INF = float("inf")


def test_pad_code_never_truncates(spark):
    df = spark.createDataFrame([("7",), ("007",), ("1234",), (None,)], "c string")
    assert [r[0] for r in df.select(pad_code("c", 3)).collect()] == ["007", "007", "1234", None]


def test_division_rounding_and_risk(spark):
    df = spark.createDataFrame([(100, 3.0), (5, 0.0), (0, 0.0), (None, 2.0), (-4, 0.0)], "n long, a double")
    rows = df.select(safe_density("n", "a").alias("d")).collect()
    assert [r["d"] for r in rows] == [100 / 3, INF, None, None, -INF]
    values = [0.125, 0.135, 2.675, 1.005, 33.333333333333336, 0.0, INF]
    got = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double") \
        .select(fill_and_round("x").alias("r")).collect()
    # Half-even on the scaled double, as numpy rounds.
    assert [r["r"] for r in got] == [float(np.round(v, 2)) for v in values] + [0.0]
    risk = spark.createDataFrame([(0, INF), (2, INF), (3, 1.5)], "n long, d double") \
        .select(hail_risk_score("n", "d").alias("s")).collect()
    assert [r["s"] for r in risk] == [None, INF, 4.5]


def test_file_names_and_times(spark):
    names = ["2026-06-14.csv", "2026-02-30.csv", "today_filtered_hail (1).csv", "2026-06-14.csv.bak", "x2026-06-14.csv"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(report_day_from_file_name("n")).collect()
    assert [None if r[0] is None else str(r[0]) for r in got] == ["2026-06-14", None, None, None, None]
    times = ["0915", "915", "5", "2359", "2400", "1260", "UNK", "15:05", "", "00000"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(valid_time("t")).collect()
    assert [r[0] for r in got] == [True, True, True, True, False, False, False, False, False, False]


def test_layer_colours_clamp_and_truncate(spark):
    xs = [0.0, 10.7, 99.9, 100.0, -5.0, INF, 1e12]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    x = F.col("x")
    rows = df.select(vehicle_density_color(x).alias("v"), population_density_color(x).alias("p"),
                     median_income_color(x * 1000).alias("m"), per_capita_income_color(x * 1000).alias("c")).collect()

    def clamp(v):
        return max(0, min(255, v))

    for xv, r in zip(xs, rows):
        t2 = int(2 * xv) if abs(xv) < 1e15 else (10 ** 16 if xv > 0 else -10 ** 16)
        expected_v = [255, clamp(255 - t2), 0, 100] if xv < 100 else [255, 0, 0, 150]
        assert r["v"] == expected_v
        half = int(xv / 2) if abs(xv) < 1e15 else 10 ** 16
        c = clamp(128 + min(127, half))
        assert r["p"] == [c, 0, c, 120]
        if abs(xv) < 1e9:
            assert r["m"] == [clamp(int(xv * 1000 / 200)), clamp(int(xv * 1000 / 400)), 255, 120]
            assert r["c"] == [0, clamp(int(xv * 1000 / 300)), 0, 120]


def test_tooltip_matches_python_formatting(spark):
    values = [0.0, 1234.5, 0.125, 2.675, 1234567.891, 0.005, 99.995, -1.5, INF]
    got = spark.createDataFrame([(v,) for v in values], "x double") \
        .select(tooltip_text("Median Income", F.col("x")).alias("t")).collect()
    assert [r["t"] for r in got] == [f"Median Income: {v:,.2f}" for v in values]
