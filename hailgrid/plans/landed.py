"""Scores straight from landed files: daily report CSVs and tract boundary file sets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.columns import report_day_from_file_name
from hailgrid.operators.scoring import SCORE_COLUMNS, count_reports_within, score_each_day, variant_rows
from hailgrid.operators.spatial import covered_subset
from hailgrid.plans.context import build_coverage_index
from hailgrid.plans.scores import days_array
from hailgrid.session import work_dir
from hailgrid.sources.csv_files import parse_report_files
from hailgrid.sources.shapefile import read_boundary_sets
from hailgrid.sources.sinks import read_parquet, save_table
from hailgrid.sources.tables import REPORT_COLUMNS, Tables, require_columns


def first_landed(files: DataFrame) -> DataFrame:
    """``file_id, report_day`` of the first delivery of each dated file of each feed."""
    parts = F.split("path", "/")
    dated = files.select("file_id", parts[1].alias("feed"), parts[2].alias("landed"), parts[3].alias("file_name")) \
        .withColumn("report_day", report_day_from_file_name("file_name")).where("report_day IS NOT NULL")
    return dated.groupBy("feed", "file_name", "report_day").agg(F.min(F.struct("landed", "file_id")).alias("first")) \
        .select("first.file_id", "report_day")


def score_landed(spark: SparkSession, report_files: DataFrame, boundary_files: DataFrame, regions: DataFrame,
                 ownership: DataFrame, folder: str) -> dict[str, str]:
    """Score every landed report day and save the results below ``folder``; returns their paths.

    ``scored_tracts`` has all tracts with a defined density for each day, days without reports included;
    ``covered_reports`` the reports inside their coverage.  Reports are in degrees, so tracts in any other
    coordinate system are not matched; ``tracts_set_aside`` records them.
    """
    require_columns(report_files, ("file_id", "path", "content"), "landed report files")
    require_columns(boundary_files, ("path", "content"), "landed boundary files")
    paths = {name: os.path.join(folder, name) for name in ("tracts", "tracts_set_aside", "scored_tracts", "covered_reports")}
    save_table(read_boundary_sets(boundary_files), paths["tracts"])
    tracts = read_parquet(spark, paths["tracts"])
    save_table(tracts.where("srid IS NULL").drop("geometry"), paths["tracts_set_aside"])
    tracts = tracts.where("srid IS NOT NULL")

    first = first_landed(report_files)
    reports = parse_report_files(report_files.join(first.select("file_id"), "file_id", "left_semi")) \
        .where("Lat IS NOT NULL AND Lon IS NOT NULL")
    index = build_coverage_index(tracts, regions, ownership)
    index.cells = index.cells.checkpoint()
    rows = variant_rows(tracts, regions, ownership, None, "combined")
    scored = score_each_day(rows, count_reports_within(index, reports), days_array(first)).select("report_day", *SCORE_COLUMNS)
    save_table(scored.repartition("report_day"), paths["scored_tracts"], "report_day")
    covered = index.classify_rows(reports).where(covered_subset()).select("report_day", "feed", "file_id", *REPORT_COLUMNS)
    save_table(covered, paths["covered_reports"], "report_day")
    return paths


def score_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined scores of every report day among the landed files, after saving them with the covered reports."""
    t = Tables(spark, tables_dir)
    landed = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("report_csv_files", "boundary_files")]
    paths = score_landed(spark, *landed, t.regions, t.ownership, work_dir(spark, "landed-scores"))
    return read_parquet(spark, paths["scored_tracts"]).select("report_day", *SCORE_COLUMNS)
