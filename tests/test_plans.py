"""Plan checks: the spatial jobs stay equi-joins in the JVM, and single-day scans are pruned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hailgrid.plans import coverage, maps, scores, season
from hailgrid.plans.deliveries import split_by_quality
from tests.conftest import tables_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [scores.rank_risky_tracts, season.join_reports_to_tracts,
                                 season.daily_tract_report_counts, coverage.covered_reports_combined],
                         ids=lambda j: j.__name__)
def test_no_nested_loops_products_or_python(spark, data_root, job):
    plan = _plan(job(spark, tables_dir(data_root, "sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_single_day_scan_gets_the_range_of_the_day_file_ids(spark, data_root):
    plan = _plan(scores.rank_risky_tracts(spark, tables_dir(data_root, "sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "Lat" in line]
    assert pushed and all("GreaterThanOrEqual(file_id" in line and "LessThanOrEqual(file_id" in line for line in pushed)


def test_containment_is_planned_once(spark, data_root):
    plan = season.daily_tract_report_counts(spark, tables_dir(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"isnull\(_tracts#", plan)) == 1


@pytest.mark.parametrize("job", [maps.density_choropleth_classes, maps.state_map_center, maps.state_options],
                         ids=lambda j: j.__name__)
def test_maps_without_reports_read_none(spark, data_root, job):
    read = job(spark, tables_dir(data_root, "sf0.001")).inputFiles()
    assert read and not any("hail_reports" in path for path in read)


def test_clean_report_rows_are_found_without_lists_of_reasons(spark):
    rows = spark.createDataFrame(
        [("2026-06-14", "0915", 100, 40.0, -95.0), ("2026-06-14", None, 0, 40.0, -95.0), (None, "0915", 100, 91.0, None)],
        "day string, Time string, Size int, Lat double, Lon double").withColumn("report_day", F.col("day").cast("date"))
    clean, bad = split_by_quality(rows)
    assert "lambda" not in clean._jdf.queryExecution().optimizedPlan().toString()
    assert [r.Size for r in clean.collect()] == [100]
    assert {tuple(r.reasons) for r in bad.collect()} == {("bad_time", "bad_size"), ("no_file_date", "missing_coordinate", "coordinate_out_of_range")}
