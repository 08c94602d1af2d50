"""The season's best record of hail: all deliveries of a report merged into one observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.plans.sql_fragments import FILES_CTE
from hailgrid.session import work_dir
from hailgrid.sources.reports import scan_report_rows
from hailgrid.sources.sinks import read_parquet, save_table
from hailgrid.sources.tables import Tables

OBSERVATION = ["feed", "report_day", "Time", "Location", "Lat", "Lon"]


def consolidate(report_files: DataFrame, hail_reports: DataFrame) -> DataFrame:
    """One row per observation of the dated files, with the range of its sizes, its comments and its deliveries.

    Corrections and late files repeat an observation's time and place with another size or comment.  Times of
    fewer than four digits get their leading zeros back; anything else is compared as it stands.
    """
    dated = scan_report_rows(report_files, hail_reports).where("report_day IS NOT NULL").select("file_id", "landed_at", *OBSERVATION, "Size", "Comments")
    time = F.when(F.col("Time").rlike(r"^[0-9]{1,4}\z"), F.lpad("Time", 4, "0")).otherwise(F.col("Time"))
    size = F.when(F.col("Size") > 0, F.col("Size"))
    # Few rows are equal, so they are dealt out before they are grouped: the tasks that read them keep none.
    # Equal rows of a file shrink to one before the observations are put together.
    rows = dated.withColumn("Time", time).repartition("feed", "report_day", "Time", "Location").groupBy("file_id", "landed_at", *OBSERVATION, "Comments").agg(F.min(size).alias("low"), F.max(size).alias("high"))
    return rows.groupBy(*OBSERVATION).agg(
        F.min("low").alias("min_size"), F.max("high").alias("max_size"), F.array_sort(F.collect_set("Comments")).alias("comments"),
        F.size(F.collect_set("file_id")).cast("long").alias("deliveries"), F.min("landed_at").alias("first_landed_at"))


def consolidated_hail_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations of all report days, read from the table by day that they were saved to."""
    t = Tables(spark, tables_dir)
    folder = work_dir(spark, "observations")
    observations = consolidate(t.report_files, t.hail_reports)
    save_table(observations.hint("rebalance", "report_day"), folder, "report_day")
    return read_parquet(spark, folder).select(*observations.columns)


# Check SQL (DuckDB dialect).
CONSOLIDATED_HAIL_REPORTS_SQL = f"""WITH {FILES_CTE}
SELECT feed, report_day, CASE WHEN regexp_full_match(Time, '[0-9]{{1,4}}') THEN lpad(Time, 4, '0') ELSE Time END AS Time, Location, Lat, Lon,
       min(Size) FILTER (Size > 0) AS min_size, max(Size) FILTER (Size > 0) AS max_size,
       coalesce(list_sort(list(DISTINCT Comments) FILTER (Comments IS NOT NULL)), []) AS comments,
       count(DISTINCT file_id) AS deliveries, min(landed_at) AS first_landed_at
FROM hail_reports JOIN files USING (file_id) WHERE report_day IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6"""
