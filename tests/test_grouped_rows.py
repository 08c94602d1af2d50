"""Jobs over wide report rows keep the memory of a task apart from the size of the files that it reads."""

import datetime as dt
import re

import pytest

from hailgrid.plans import deliveries, observations, places
from hailgrid.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up deliveries of four feeds, whose rows are spread over eight files; some lack their coordinates."""
    out = tmp_path_factory.mktemp("deliveries")
    files = [(i, f"feed{i % 4}", "2026-06-14.csv", dt.datetime(2026, 6, 15, i), "filtered", None, "") for i in range(8)]
    rows = [(i % 8, "1200", 100, f"place {i % 50}", "county", "NE", None if i % 5 == 0 else 40.0, -98.0, "made up") for i in range(800)]
    spark.createDataFrame(files, SCHEMAS["report_files"]).write.parquet(f"{out}/report_files.parquet")
    spark.createDataFrame(rows, SCHEMAS["hail_reports"]).repartition(8).write.parquet(f"{out}/hail_reports.parquet")
    return str(out)


def consolidated(spark, folder):
    t = Tables(spark, folder)
    return observations.consolidate(t.report_files, t.hail_reports)


def history_of_one_site(spark, folder):
    reports = spark.read.parquet(f"{folder}/hail_reports.parquet").selectExpr("DATE'2026-06-14' AS report_day", "Lon", "Lat", "Size")
    return places.site_history(spark.createDataFrame([(1, -98.0, 40.0)], "site int, lon double, lat double"), reports)


@pytest.mark.parametrize("job, key", [(deliveries.repeated_report_rows, "Comments"), (deliveries.late_report_rows, "Comments"),
                                      (consolidated, "Comments"), (history_of_one_site, "cx")])
def test_rows_are_dealt_out_before_they_are_grouped(spark, folder, job, key):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString().split("\n")
    lowest = max(i for i, line in enumerate(plan) if re.search(rf"Aggregate\(keys=\[[^]]*\b{key}#", line))
    below = next(line for line in plan[lowest + 1:] if re.search("Exchange|Join|Scan", line))
    assert "Exchange hashpartitioning" in below


def test_quarantine_writes_each_feed_from_one_task(spark, folder, tmp_path):
    for path in deliveries.split_quarantine(spark, folder, str(tmp_path)):
        assert len(spark.read.parquet(path).inputFiles()) == 4
