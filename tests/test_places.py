"""Reports laid out by place: near sites against a plain search, and files that a reader of one area skips."""

import glob
import math
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from hailgrid.plans.places import read_area, save_by_place, site_history

SCHEMA = "report_day date, file_id long, Lon double, Lat double, Size int"


@pytest.fixture(scope="module")
def reports():
    rng = random.Random(5)
    day = lambda: date(2026, 6, rng.randrange(1, 4))
    rows = [(day(), 1, round(rng.uniform(-104, -90), 2), round(rng.uniform(36, 44), 2), rng.choice([None, -1, 100, 175])) for _ in range(4000)]
    # A third of all reports at one place, and positions that no map has.
    return rows + [(day(), 2, -95.0, 40.0, 100) for _ in range(2000)] + [(day(), 3, math.nan, 40.0, 1), (day(), 3, math.inf, 40.0, 1), (day(), 3, -95.0, -math.inf, 1)]


@pytest.mark.parametrize("km", [0.0, 5.0, 40.0])
def test_history_equals_a_plain_search(spark, tmp_path, reports, km):
    sites = [("a", -95.0, 40.0), ("b", -95.0, 40.04), ("c", -100.01, 38.2), ("d", -91.5, 43.9), ("far", 10.0, 50.0), ("none", None, 40.0)]
    save_by_place(spark.createDataFrame(reports, SCHEMA), f"{tmp_path}/archive")
    got = {(r.site, r.report_day): (r.reports, r.nearest_km, r.max_size) for r in site_history(
        spark.createDataFrame(sites, "site string, lon double, lat double"), spark.read.parquet(f"{tmp_path}/archive"), km).collect()}
    want = {}
    for name, x, y in sites[:-1]:
        for day, _, lon, lat, size in reports:
            if math.isfinite(lon + lat) and (d := math.hypot((x - lon) * 111.32 * math.cos(math.radians(lat)), (y - lat) * 111.32)) <= km:
                n, nearest, largest = want.get((name, day), (0, math.inf, None))
                want[name, day] = n + 1, min(nearest, d), max(largest or 0, size or 0, 0) or None
    assert got == {k: (n, pytest.approx(d, abs=0.0051), size) for k, (n, d, size) in want.items()}


def test_one_area_reads_few_files(spark, tmp_path, reports):
    save_by_place(spark.createDataFrame(reports[:6000], SCHEMA), f"{tmp_path}/archive", rows_per_file=100)
    area = (-98.0, 37.0, -97.0, 38.0)
    found = read_area(spark.read.parquet(f"{tmp_path}/archive"), *area)
    assert found.count() == sum(area[0] <= r[2] <= area[2] and area[1] <= r[3] <= area[3] for r in reports[:6000])
    assert "GreaterThanOrEqual(Lon" in found._jdf.queryExecution().toString()
    touched = total = 0
    for file in glob.glob(f"{tmp_path}/archive/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        ends = {c.path_in_schema: c.statistics for c in map(group.column, range(group.num_columns))}
        total += 1
        touched += all(ends[c].min <= high and ends[c].max >= low for c, low, high in (("Lon", area[0], area[2]), ("Lat", area[1], area[3])))
    assert total >= 40 and touched <= total / 10
