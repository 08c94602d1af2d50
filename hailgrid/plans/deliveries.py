"""Jobs over delivered report files: scans, validation, manifests and the snapshot archive."""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.columns import valid_time
from hailgrid.plans.context import HailContext
from hailgrid.plans.sql_fragments import check_sql
from hailgrid.session import checkpoint_dir, work_dir
from hailgrid.sources.reports import dated_files, deliveries_by_day, scan_report_rows
from hailgrid.sources.sinks import complete_versions, new_version, path_exists, read_parquet
from hailgrid.sources.tables import REPORT_COLUMNS

QUARANTINE_REASONS = ("no_file_date", "missing_coordinate", "coordinate_out_of_range",
                      "bad_time", "bad_size")


def scan_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row of every delivery, tagged with feed, delivery and the day named by the file."""
    t = HailContext(spark, tables_dir).t
    return scan_report_rows(t.report_files, t.hail_reports)


def scan_raw_layout_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of raw-layout files that are real report lines (Time made of digits only)."""
    t = HailContext(spark, tables_dir).t
    raw = dated_files(t.report_files).where(F.col("layout") == "raw") \
        .select("file_id", "feed", "report_day")
    rows = t.hail_reports.where(F.col("Time").rlike("^[0-9]+$"))
    return rows.join(raw, "file_id").select("feed", "file_id", "report_day", *REPORT_COLUMNS)


def _failed_checks() -> list[Column]:
    """Whether a report row fails each of the checks named in ``QUARANTINE_REASONS``; never null.

    Rows must carry ``report_day`` (null for undated files) and the eight report columns.
    """
    lat, lon, size = F.col("Lat"), F.col("Lon"), F.col("Size")
    failed = [
        F.col("report_day").isNull(),
        lat.isNull() | lon.isNull(),
        (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180),
        ~valid_time("Time"),
        size.isNull() | (size <= 0),
    ]
    return [F.coalesce(f, F.lit(False)) for f in failed]


def split_by_quality(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean report rows, and bad ones with ``reasons``: why they cannot be used, in a fixed order.

    Most rows are clean, so rows are parted by plain conditions and only bad ones get a list of reasons.
    """
    failed = _failed_checks()
    bad = reduce(or_, failed)
    reasons = F.filter(F.array(*[F.when(f, F.lit(reason)) for f, reason in zip(failed, QUARANTINE_REASONS)]), lambda x: x.isNotNull())
    return rows.where(~bad), rows.where(bad).withColumn("reasons", reasons)


def quarantine_bad_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered report rows that cannot be dated, located or read, with their reasons."""
    t = HailContext(spark, tables_dir).t
    _, bad = split_by_quality(scan_report_rows(t.report_files, t.hail_reports))
    return bad.select("file_id", *REPORT_COLUMNS, "reasons")


def split_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write clean rows and quarantined rows (with reasons) to two tables in a new version of ``out_dir``.

    Only clean rows feed downstream scoring tables.  Both tables are
    partitioned by ``feed``.
    """
    t = HailContext(spark, tables_dir).t
    clean_rows, bad_rows = split_by_quality(scan_report_rows(t.report_files, t.hail_reports))
    version = new_version(out_dir)
    clean, bad = os.path.join(version, "clean_reports"), os.path.join(version, "quarantine")
    # A writing task sorts its rows by feed, so it gets a bounded share of them and few feeds.
    for rows, path in ((clean_rows, clean), (bad_rows, bad)):
        rows.hint("rebalance", "feed").write.mode("errorifexists").partitionBy("feed").parquet(path)
    return clean, bad


def quarantine_saved(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part clean from bad report rows, save both, and read the bad ones with their reasons back."""
    _, bad = split_quarantine(spark, tables_dir, out_dir or work_dir(spark, "quarantine"))
    return spark.read.parquet(bad).select("file_id", *REPORT_COLUMNS, "reasons")


REPORT_KEY = list(REPORT_COLUMNS)
# Few rows are equal, so counting them where they are read would only fill the memory of the reading tasks.
# They are first dealt out by these columns, which every group has in common.
REPORT_PLACE = ["Time", "Location"]


def late_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows present more often in the latest delivery of a day than in its first delivery."""
    t = HailContext(spark, tables_dir).t
    d = deliveries_by_day(t.report_files).where(F.col("deliveries") >= 2)
    sides = d.select("feed", "report_day", F.col("first_file_id").alias("file_id"), F.lit(0).alias("side")) \
        .unionByName(d.select("feed", "report_day", F.col("latest_file_id").alias("file_id"),
                              F.lit(1).alias("side")))
    rows = t.hail_reports.join(sides, "file_id").repartition("feed", "report_day", *REPORT_PLACE)
    counted = rows.groupBy("feed", "report_day", *REPORT_KEY).agg(
        F.count(F.when(F.col("side") == 1, 1)).alias("a"),
        F.count(F.when(F.col("side") == 0, 1)).alias("b"))
    return counted.where(F.col("a") > F.col("b")) \
        .select("feed", "report_day", *REPORT_KEY, (F.col("a") - F.col("b")).alias("extra"))


def repeated_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows inside each delivered file, with their number of occurrences."""
    t = HailContext(spark, tables_dir).t
    return t.hail_reports.repartition("file_id", *REPORT_PLACE).groupBy("file_id", *REPORT_KEY).agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1)


def feed_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a dated file between each feed's first and last delivered day."""
    t = HailContext(spark, tables_dir).t
    days = dated_files(t.report_files).where(F.col("report_day").isNotNull()) \
        .select("feed", "report_day").distinct()
    span = days.groupBy("feed").agg(F.min("report_day").alias("d0"), F.max("report_day").alias("d1"))
    calendar = span.select("feed", F.explode(F.sequence("d0", "d1")).alias("report_day"))
    return calendar.join(days, ["feed", "report_day"], "left_anti") \
        .select("feed", F.col("report_day").alias("missing_day"))


ARCHIVE_COLUMNS = ["feed", "report_day", "file_id", *REPORT_COLUMNS]


def ingest_snapshots(report_files: DataFrame, hail_reports: DataFrame, archive_dir: str) -> dict:
    """Archive the first delivery of every feed and report day not archived yet.

    Layout under ``archive_dir``, with a folder for each run in the first two:

    * ``rows``       -- report rows, partitioned by ``report_day``;
    * ``manifest``   -- one row per archived feed-day: ``feed``, ``report_day``, ``file_id``,
      ``rows``, ``header_only``;
    * ``quarantine`` -- undated files with their name and reason.

    A feed-day already in the manifest is skipped, so re-runs over the same
    or newer landings never change or duplicate archived rows.  A run counts
    once its manifest is complete, which comes last: what a failed run left is
    never read, and the next run archives its feed-days.
    """
    spark = report_files.sparkSession
    rows_dir = os.path.join(archive_dir, "rows")
    manifest_dir = os.path.join(archive_dir, "manifest")
    quarantine_dir = os.path.join(archive_dir, "quarantine")

    winners = deliveries_by_day(report_files).select(
        "feed", "report_day", F.col("first_file_id").alias("file_id"))
    done = complete_versions(spark, manifest_dir)
    if done:
        known = spark.read.parquet(*[os.path.join(manifest_dir, run) for run in done]).select("feed", "report_day")
        winners = winners.join(known, ["feed", "report_day"], "left_anti")
    checkpoint_dir(spark)
    winners = winners.checkpoint(eager=True)
    if not done or not winners.isEmpty():
        manifest_run = new_version(manifest_dir)
        rows_run = os.path.join(rows_dir, os.path.basename(manifest_run))
        # Few files a day, however many feeds there are.
        hail_reports.join(winners, "file_id").select(*ARCHIVE_COLUMNS).hint("rebalance", "report_day") \
            .write.mode("errorifexists").partitionBy("report_day").parquet(rows_run)
        counts = hail_reports.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        winners.join(counts, "file_id", "left") \
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")) \
            .select("feed", "report_day", "file_id", "rows", (F.col("rows") == 0).alias("header_only")) \
            .write.mode("errorifexists").parquet(manifest_run)

    undated = dated_files(report_files).where(F.col("report_day").isNull()) \
        .select("file_id", "feed", "file_name", "landed_at", F.lit("no_file_date").alias("reason"))
    if path_exists(spark, quarantine_dir):
        seen = read_parquet(spark, quarantine_dir).select("file_id")
        undated = undated.join(seen, "file_id", "left_anti")
    undated.write.mode("append").parquet(quarantine_dir)
    return {"rows": rows_dir, "manifest": manifest_dir, "quarantine": quarantine_dir}


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived report rows of all complete runs (report_day comes back from the partition folders)."""
    from hailgrid.sources.tables import REPORT_FIELDS
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("feed", T.StringType()), T.StructField("file_id", T.LongType()), *REPORT_FIELDS,
                           T.StructField("report_day", T.DateType())])
    rows_dir = os.path.join(archive_dir, "rows")
    runs = [os.path.join(rows_dir, run) for run in complete_versions(spark, os.path.join(archive_dir, "manifest"))]
    if not runs:
        raise FileNotFoundError(f"no complete archive in {archive_dir}")
    return spark.read.schema(schema).option("basePath", rows_dir).parquet(*runs).select(*ARCHIVE_COLUMNS)


def ingest_report_snapshots(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive first deliveries by report day and return the archived rows."""
    t = HailContext(spark, tables_dir).t
    target = archive_dir or work_dir(spark, "snapshot-archive")
    ingest_snapshots(t.report_files, t.hail_reports, target)
    return read_archive(spark, target)


# Check SQL of the jobs above, used by the test suite (DuckDB dialect).
_EIGHT = "Time, Size, Location, County, State, Lat, Lon, Comments"

SCAN_REPORT_FILES_SQL = check_sql(f"""
SELECT f.feed, f.file_id, f.file_name, f.landed_at, f.layout, f.report_day, {_EIGHT}
FROM hail_reports r JOIN files f USING (file_id)""", parts=())

SCAN_RAW_LAYOUT_REPORTS_SQL = check_sql(f"""
SELECT f.feed, f.file_id, f.report_day, {_EIGHT}
FROM hail_reports r JOIN files f USING (file_id)
WHERE f.layout = 'raw' AND regexp_full_match(Time, '[0-9]+')""", parts=())

QUARANTINE_BAD_REPORTS_SQL = check_sql(f"""
SELECT * FROM (
  SELECT r.file_id, {_EIGHT}, list_filter([
    CASE WHEN f.report_day IS NULL THEN 'no_file_date' END,
    CASE WHEN Lat IS NULL OR Lon IS NULL THEN 'missing_coordinate' END,
    CASE WHEN Lat < -90 OR Lat > 90 OR Lon < -180 OR Lon > 180 THEN 'coordinate_out_of_range' END,
    CASE WHEN NOT coalesce(regexp_full_match(Time, '[0-9]{{1,4}}')
                  AND TRY_CAST(substr(lpad(Time, 4, '0'), 1, 2) AS INTEGER) <= 23
                  AND TRY_CAST(substr(lpad(Time, 4, '0'), 3, 2) AS INTEGER) <= 59, false)
         THEN 'bad_time' END,
    CASE WHEN Size IS NULL OR Size <= 0 THEN 'bad_size' END], lambda x: x IS NOT NULL) AS reasons
  FROM hail_reports r JOIN files f USING (file_id))
WHERE len(reasons) > 0""", parts=())

LATE_REPORT_ROWS_SQL = check_sql(f"""
SELECT feed, report_day, {_EIGHT}, a - b AS extra FROM (
  SELECT d.feed, d.report_day, {_EIGHT},
         count(*) FILTER (WHERE r.file_id = d.latest_file_id) AS a,
         count(*) FILTER (WHERE r.file_id = d.first_file_id) AS b
  FROM day_files d JOIN hail_reports r ON r.file_id IN (d.first_file_id, d.latest_file_id)
  WHERE d.deliveries >= 2
  GROUP BY ALL) WHERE a > b""", parts=())

REPEATED_REPORT_ROWS_SQL = check_sql(f"""
SELECT file_id, {_EIGHT}, count(*) AS occurrences FROM hail_reports GROUP BY ALL HAVING count(*) > 1""",
                                         parts=())

FEED_DELIVERY_GAPS_SQL = check_sql("""
SELECT s.feed, CAST(g.d AS DATE) AS missing_day
FROM (SELECT feed, min(report_day) AS d0, max(report_day) AS d1 FROM files WHERE report_day IS NOT NULL GROUP BY feed) s,
     LATERAL (SELECT unnest(generate_series(s.d0, s.d1, INTERVAL 1 DAY)) AS d) g
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.feed = s.feed AND f.report_day = CAST(g.d AS DATE))""",
                                       parts=())

INGEST_REPORT_SNAPSHOTS_SQL = check_sql(f"""
SELECT d.feed, d.report_day, r.file_id, {_EIGHT}
FROM hail_reports r JOIN day_files d ON r.file_id = d.first_file_id""", parts=())
