"""Delivered daily report files and the rows they carry.

A report file is named after its report day (``YYYY-MM-DD.csv``); a day can
be delivered more than once by the same feed.  The first delivery of a feed
and day (earliest ``landed_at``, then lowest ``file_id``) is the snapshot the
scores use; later deliveries only add late reports.  Days come from file
names only, never from the clock.

``report_files`` is one row per delivered file and stays small next to the
report rows, so joins with it plan as broadcast hash joins by Spark's own
size estimate and the report rows are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.columns import report_day_from_file_name
from hailgrid.sources.tables import REPORT_COLUMNS

FILE_COLUMNS = ("feed", "file_id", "file_name", "landed_at", "layout")


def dated_files(report_files: DataFrame) -> DataFrame:
    """Files with ``report_day`` (null for undated names)."""
    return report_files.withColumn("report_day", report_day_from_file_name("file_name"))


def deliveries_by_day(report_files: DataFrame) -> DataFrame:
    """One row per feed and dated report day.

    Columns: ``feed, report_day, first_file_id, first_landed_at,
    latest_file_id, deliveries``.  First is the earliest ``landed_at`` then
    lowest ``file_id``; latest the greatest ``landed_at`` then greatest
    ``file_id``.
    """
    f = dated_files(report_files).where(F.col("report_day").isNotNull())
    order = F.struct("landed_at", "file_id")
    agg = f.groupBy("feed", "report_day").agg(
        F.min(order).alias("_first"), F.max(order).alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("feed", "report_day",
                      F.col("_first.file_id").alias("first_file_id"),
                      F.col("_first.landed_at").alias("first_landed_at"),
                      F.col("_latest.file_id").alias("latest_file_id"),
                      "deliveries")


def first_delivery_files(report_files: DataFrame, day=None) -> DataFrame:
    """``file_id, feed, report_day`` of the winning delivery of each feed and day (optionally one day)."""
    d = deliveries_by_day(report_files)
    if day is not None:
        d = d.where(F.col("report_day") == F.lit(day).cast("date"))
    return d.select(F.col("first_file_id").alias("file_id"), "feed", "report_day")


def latest_delivery_files(report_files: DataFrame) -> DataFrame:
    """``file_id, feed, report_day`` of the latest delivery of each feed and day."""
    d = deliveries_by_day(report_files)
    return d.select(F.col("latest_file_id").alias("file_id"), "feed", "report_day")


def scan_report_rows(report_files: DataFrame, hail_reports: DataFrame) -> DataFrame:
    """Every report row of every delivery, tagged with its file.

    Columns: ``feed, file_id, file_name, landed_at, layout, report_day`` and
    the eight report columns.  Raw-layout files carry the same eight values
    by position, so both layouts share one schema.
    """
    files = dated_files(report_files).select(*FILE_COLUMNS, "report_day")
    return hail_reports.join(files, "file_id", "inner") \
        .select(*FILE_COLUMNS, "report_day", *REPORT_COLUMNS)


def first_delivery_reports(report_files: DataFrame, hail_reports: DataFrame, day=None,
                           located: bool = True) -> DataFrame:
    """Rows of the first delivery of each feed and dated day (one day if ``day`` is given).

    Columns: ``feed, report_day, file_id`` and the eight report columns.
    With ``located`` only rows with both coordinates are kept.  For one day
    the range of the winning file ids is also pushed into the report scan, so
    Parquet row groups of other days are skipped by their statistics; the join
    does the exact match.
    """
    winners = first_delivery_files(report_files, day)
    rows = hail_reports
    if day is not None:
        ids = winners.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high")).first()
        rows = rows.where(F.lit(False) if ids.low is None else F.col("file_id").between(ids.low, ids.high))
    if located:
        rows = rows.where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull())
    return rows.join(winners, "file_id", "inner") \
        .select("feed", "report_day", "file_id", *REPORT_COLUMNS)


def latest_delivery_reports(report_files: DataFrame, hail_reports: DataFrame,
                            located: bool = True) -> DataFrame:
    """Rows of the latest delivery of each feed and dated day (same columns as the first-delivery rows)."""
    winners = latest_delivery_files(report_files)
    rows = hail_reports
    if located:
        rows = rows.where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull())
    return rows.join(winners, "file_id", "inner") \
        .select("feed", "report_day", "file_id", *REPORT_COLUMNS)


def report_days(report_files: DataFrame) -> DataFrame:
    """Distinct report days named by at least one dated file of any feed (header-only included)."""
    return dated_files(report_files).where(F.col("report_day").isNotNull()) \
        .select("report_day").distinct()
