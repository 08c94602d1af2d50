"""Scores from landed files, against the check SQL of the daily scores over the same rows as tables."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hailgrid.plans.landed import score_landed, score_landed_files
from hailgrid.plans.scores import DAILY_TRACT_SCORES_SQL
from hailgrid.sources.csv_files import parse_report_files
from hailgrid.sources.shapefile import scan_tract_boundary_files
from hailgrid.sources.sinks import read_parquet
from hailgrid.sources.tables import HAIL_REPORTS, Tables
from tests.conftest import assert_same_rows, duckdb_views, tables_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_landed_scores_match_check_sql(spark, data_root, name):
    source = tables_dir(data_root, name)
    files = spark.read.parquet(f"{source}/report_csv_files.parquet")
    parts = F.split("path", "/")
    as_tables = {
        "tracts": scan_tract_boundary_files(spark, source).where("srid IS NOT NULL"),
        "hail_reports": parse_report_files(files).select(*HAIL_REPORTS.names),
        "report_files": files.select(
            "file_id", parts[1].alias("feed"), parts[3].alias("file_name"),
            F.to_timestamp_ntz(parts[2], F.lit("yyyyMMdd'T'HHmmss")).alias("landed_at"), F.lit("filtered").alias("layout"),
            F.lit(None).cast("string").alias("title_line"), F.lit(None).cast("string").alias("header_line")),
    }
    folder = tempfile.mkdtemp(prefix="hailgrid-landed-")
    for table, rows in as_tables.items():
        pq.write_table(rows.toArrow(), f"{folder}/{table}.parquet")
    for table in ("regions", "ownership", "income"):
        shutil.copy(f"{source}/{table}.parquet", folder)
    want = duckdb_views(folder).execute(DAILY_TRACT_SCORES_SQL).df()
    got = score_landed_files(spark, source).select(*want.columns).toPandas()
    assert got.hail_reports.sum() > 0
    assert_same_rows(got, want)


def test_tracts_in_metres_are_set_aside_and_recorded(spark, data_root):
    source = tables_dir(data_root, "sf0.01")
    t = Tables(spark, source)
    paths = score_landed(spark, *[spark.read.parquet(f"{source}/{n}.parquet") for n in ("report_csv_files", "boundary_files")],
                         t.regions, t.ownership, tempfile.mkdtemp(prefix="hailgrid-landed-"))
    aside = read_parquet(spark, paths["tracts_set_aside"]).select("GEOID").distinct()
    scored = read_parquet(spark, paths["scored_tracts"])
    assert aside.count() > 0 and scored.join(aside, "GEOID").isEmpty()
    per_day = scored.groupBy("report_day").agg(F.count("*").alias("n"))
    assert per_day.select("n").distinct().count() == 1
    assert not read_parquet(spark, paths["covered_reports"]).isEmpty()
