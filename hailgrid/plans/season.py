"""Season-wide spatial jobs: report-to-tract matches, coverage and their roll-ups.

Every job reads the located first-delivery reports of all dated days.  Jobs
that only count pre-aggregate identical positions per key before the
point-in-polygon test; jobs that return report rows classify each row once
against the broadcast grid index (no shuffle of the reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.columns import report_hour
from hailgrid.operators.scoring import count_reports_within
from hailgrid.operators.spatial import covered_all, tract_edges
from hailgrid.plans.context import HailContext
from hailgrid.plans.sql_fragments import check_sql
from hailgrid.sources.reports import (
    deliveries_by_day, first_delivery_reports, latest_delivery_reports, report_days,
)
from hailgrid.sources.tables import REPORT_COLUMNS

ROW_COLUMNS = ["report_day", "file_id", *REPORT_COLUMNS]


def join_reports_to_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located first-delivery report row paired with the kept tract strictly containing it."""
    ctx = HailContext(spark, tables_dir)
    return ctx.index.locate(ctx.first_reports(), rows=True).select(*ROW_COLUMNS, "GEOID", "STATEFP")


def daily_tract_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports strictly inside each kept tract per report day."""
    ctx = HailContext(spark, tables_dir)
    return count_reports_within(ctx.index, ctx.first_reports(), keys=("report_day",)) \
        .select("report_day", "GEOID", "STATEFP", F.col("reports").cast("long"))


def households_exposed_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and state: tracts hit, reports inside them, and the households and people living there.

    Household and population figures are reduced to one value per tract
    before they meet the daily counts, so repeated attribute rows never
    multiply a tract.
    """
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    counts = count_reports_within(ctx.index, ctx.first_reports(), keys=("report_day",))
    from hailgrid.operators.tracts import ownership_households
    hh = ownership_households(t.ownership).groupBy("tract_geoid") \
        .agg(F.sum("households_with_vehicles").alias("hh"))
    pop = t.income.groupBy("tract_geoid").agg(F.max("total_population").alias("pop"))
    j = counts.join(hh, counts["GEOID"] == hh["tract_geoid"], "left").drop("tract_geoid") \
              .join(pop, counts["GEOID"] == pop["tract_geoid"], "left").drop("tract_geoid")
    return j.groupBy("report_day", "STATEFP").agg(
        F.count(F.lit(1)).alias("tracts_hit"),
        F.sum("reports").cast("long").alias("reports"),
        F.sum(F.coalesce("hh", F.lit(0))).cast("long").alias("households_exposed"),
        F.sum(F.coalesce("pop", F.lit(0))).cast("long").alias("population_exposed"))


def _classified_reports(ctx: HailContext, reports: DataFrame | None = None) -> DataFrame:
    """Located first-delivery rows with their coverage status (``_loc``) against all kept tracts."""
    return ctx.coverage_index.classify_rows(ctx.first_reports() if reports is None else reports)


def _classified_counts(ctx: HailContext, keys) -> DataFrame:
    """Located first-delivery report counts per ``keys`` and position, with coverage status ``_loc``."""
    pre = ctx.first_reports().groupBy(*keys, "Lon", "Lat").agg(F.count(F.lit(1)).alias("_n"))
    return ctx.coverage_index.classify(pre)


def storm_day_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report days ranked by covered reports: located, covered and tracts hit per day."""
    ctx = HailContext(spark, tables_dir)
    c = _classified_counts(ctx, ["report_day"])
    per_day = c.groupBy("report_day").agg(
        F.sum("_n").alias("located"),
        F.sum(F.when(covered_all(), F.col("_n")).otherwise(F.lit(0))).alias("covered"),
        F.count_distinct(F.col("_loc.g")).alias("tracts_hit"))
    days = report_days(ctx.t.report_files)
    return days.join(per_day, "report_day", "left").select(
        "report_day",
        F.coalesce("located", F.lit(0)).cast("long").alias("located"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
        F.coalesce("tracts_hit", F.lit(0)).cast("long").alias("tracts_hit")) \
        .orderBy(F.col("covered").desc(), F.col("report_day").asc())


def report_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports strictly inside kept tracts per state and UTC hour of the report time."""
    ctx = HailContext(spark, tables_dir)
    r = ctx.first_reports().withColumn("hour", report_hour("Time")).where(F.col("hour").isNotNull())
    return count_reports_within(ctx.index, r, keys=("hour",)) \
        .groupBy("STATEFP", "hour").agg(F.sum("reports").cast("long").alias("reports")) \
        .select("STATEFP", F.col("hour").cast("int"), "reports")


def monthly_state_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reports inside tracts, days with hail and tracts hit per state."""
    ctx = HailContext(spark, tables_dir)
    daily = count_reports_within(ctx.index, ctx.first_reports(), keys=("report_day",))
    return daily.withColumn("month", F.trunc("report_day", "month")) \
        .groupBy("month", "STATEFP").agg(
            F.sum("reports").cast("long").alias("reports"),
            F.count_distinct("report_day").alias("hail_days"),
            F.count_distinct("GEOID").alias("tracts_hit"))


def _positive_size(c="Size"):
    return F.when(F.col(c) > 0, F.col(c))


def tract_hail_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tract over the season: hail days, reports, first and last day, largest size."""
    ctx = HailContext(spark, tables_dir)
    pre = ctx.first_reports().groupBy("report_day", "Lon", "Lat").agg(
        F.count(F.lit(1)).alias("_n"), F.max(_positive_size()).alias("_max"))
    located = ctx.index.locate(pre)
    return located.groupBy("GEOID", "STATEFP").agg(
        F.count_distinct("report_day").alias("hail_days"),
        F.sum("_n").cast("long").alias("reports"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        F.max("_max").cast("int").alias("max_size"))


def max_hail_size_by_tract_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest positive hail size per tract and day, with report and sized-report counts."""
    ctx = HailContext(spark, tables_dir)
    pre = ctx.first_reports().groupBy("report_day", "Lon", "Lat").agg(
        F.count(F.lit(1)).alias("_n"), F.max(_positive_size()).alias("_max"),
        F.count(_positive_size()).alias("_sized"))
    located = ctx.index.locate(pre)
    return located.groupBy("report_day", "GEOID").agg(
        F.sum("_n").cast("long").alias("reports"),
        F.max("_max").cast("int").alias("max_size"),
        F.sum("_sized").cast("long").alias("sized_reports"))


def late_report_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and tract, counts from first and from latest deliveries where they differ."""
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    first = count_reports_within(ctx.index, first_delivery_reports(t.report_files, t.hail_reports),
                                 keys=("report_day",)).withColumnRenamed("reports", "first_reports")
    latest = count_reports_within(ctx.index, latest_delivery_reports(t.report_files, t.hail_reports),
                                  keys=("report_day",)).withColumnRenamed("reports", "latest_reports")
    j = first.drop("STATEFP").join(latest.drop("STATEFP"), ["report_day", "GEOID"], "full")
    j = j.select("report_day", "GEOID",
                 F.coalesce("first_reports", F.lit(0)).cast("long").alias("first_reports"),
                 F.coalesce("latest_reports", F.lit(0)).cast("long").alias("latest_reports"))
    return j.where(F.col("first_reports") != F.col("latest_reports"))


def state_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows inside a kept tract whose State label differs from the tract's state."""
    ctx = HailContext(spark, tables_dir)
    located = ctx.index.locate(ctx.first_reports(), rows=True)
    abbr = ctx.t.regions.select(F.col("statefp").alias("STATEFP"), F.col("abbr").alias("tract_abbr"))
    j = located.join(abbr, "STATEFP", "left")
    label = F.upper(F.trim(F.col("State")))
    return j.where(~label.eqNullSafe(F.col("tract_abbr"))).select(*ROW_COLUMNS, "GEOID", "tract_abbr")


def reports_outside_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located report rows outside the interior of the union of the kept tracts."""
    ctx = HailContext(spark, tables_dir)
    c = _classified_reports(ctx)
    return c.where(~covered_all()).select(*ROW_COLUMNS)


def reports_on_tract_borders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covered report rows that count for no tract: they lie on a shared border or corner."""
    ctx = HailContext(spark, tables_dir)
    c = _classified_reports(ctx)
    return c.where(covered_all() & F.col("_loc.g").isNull()).select(*ROW_COLUMNS)


def report_day_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed and dated report day: first delivery, delivery count, rows and header-only flag."""
    t = HailContext(spark, tables_dir).t
    d = deliveries_by_day(t.report_files)
    rows = t.hail_reports.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    j = d.join(rows, d["first_file_id"] == rows["file_id"], "left")
    first_rows = F.coalesce("n", F.lit(0)).cast("long")
    return j.select("feed", "report_day", "first_file_id", "first_landed_at",
                    F.col("deliveries").cast("long"), first_rows.alias("first_rows"),
                    (first_rows == 0).alias("header_only"))


def dissolve_coverage_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline edges of the union of the kept tracts, overall (``all``) and per state.

    One pass: every edge is counted per state and over all states in the
    same aggregation with grouping sets, instead of two separate scans.
    """
    ctx = HailContext(spark, tables_dir)
    from hailgrid.operators.spatial import normalized_edges
    e = normalized_edges(tract_edges(ctx.kept.select("GEOID", "STATEFP", "geometry")))
    key = ["x1", "y1", "x2", "y2"]
    counted = e.groupingSets([key + ["STATEFP"], key], *key, "STATEFP") \
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")) \
        .where("n = 1")
    return counted.select(F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("STATEFP")).alias("scope"),
                          "x1", "y1", "x2", "y2")


# Check SQL of the jobs above, used by the test suite (DuckDB dialect).
ROW_SELECT = "report_day, file_id, Time, Size, Location, County, State, Lat, Lon, Comments"

JOIN_REPORTS_TO_TRACTS_SQL = check_sql(f"SELECT {ROW_SELECT}, GEOID, STATEFP FROM located")

DAILY_TRACT_REPORT_COUNTS_SQL = check_sql(
    "SELECT report_day, GEOID, STATEFP, count(*) AS reports FROM located GROUP BY ALL")

HOUSEHOLDS_EXPOSED_BY_DAY_SQL = check_sql("""
SELECT l.report_day, l.STATEFP, count(DISTINCT l.GEOID) AS tracts_hit, sum(l.n) AS reports,
       CAST(sum(coalesce(h.hh, 0)) AS BIGINT) AS households_exposed,
       CAST(sum(coalesce(p.pop, 0)) AS BIGINT) AS population_exposed
FROM (SELECT report_day, STATEFP, GEOID, count(*) AS n FROM located GROUP BY ALL) l
LEFT JOIN (SELECT tract_geoid, sum(coalesce(households_with_1_vehicle, 0) + coalesce(households_with_2_vehicles, 0)
   + coalesce(households_with_3_vehicles, 0) + coalesce(households_with_4_vehicles, 0)
   + coalesce(households_with_5_vehicles, 0) + coalesce(households_with_6_vehicles, 0)
   + coalesce(households_with_7_vehicles, 0) + coalesce(households_with_8_or_more_vehicles, 0)) AS hh
   FROM ownership GROUP BY 1) h ON h.tract_geoid = l.GEOID
LEFT JOIN (SELECT tract_geoid, max(total_population) AS pop FROM income GROUP BY 1) p ON p.tract_geoid = l.GEOID
GROUP BY ALL""")

REPORT_HOUR_PROFILE_SQL = check_sql("""
SELECT STATEFP, CAST(substr(lpad(Time, 4, '0'), 1, 2) AS INTEGER) AS hour, count(*) AS reports
FROM located
WHERE regexp_full_match(Time, '[0-9]{1,4}')
  AND CAST(substr(lpad(Time, 4, '0'), 1, 2) AS INTEGER) <= 23
  AND CAST(substr(lpad(Time, 4, '0'), 3, 2) AS INTEGER) <= 59
GROUP BY ALL""")

MONTHLY_STATE_REPORT_COUNTS_SQL = check_sql("""
SELECT CAST(date_trunc('month', report_day) AS DATE) AS month, STATEFP, count(*) AS reports,
       count(DISTINCT report_day) AS hail_days, count(DISTINCT GEOID) AS tracts_hit
FROM located GROUP BY ALL""")

TRACT_HAIL_HISTORY_SQL = check_sql("""
SELECT GEOID, STATEFP, count(DISTINCT report_day) AS hail_days, count(*) AS reports,
       min(report_day) AS first_day, max(report_day) AS last_day,
       CAST(max(CASE WHEN Size > 0 THEN Size END) AS INTEGER) AS max_size
FROM located GROUP BY ALL""")

MAX_HAIL_SIZE_BY_TRACT_DAY_SQL = check_sql("""
SELECT report_day, GEOID, count(*) AS reports, CAST(max(CASE WHEN Size > 0 THEN Size END) AS INTEGER) AS max_size,
       count(CASE WHEN Size > 0 THEN 1 END) AS sized_reports
FROM located GROUP BY ALL""")

STATE_LABEL_MISMATCH_SQL = check_sql(f"""
SELECT {ROW_SELECT}, GEOID, g.abbr AS tract_abbr FROM located l JOIN regions g ON g.statefp = l.STATEFP
WHERE upper(trim(l.State)) IS DISTINCT FROM g.abbr""")

REPORTS_OUTSIDE_COVERAGE_SQL = check_sql(f"""
SELECT {ROW_SELECT} FROM reports r
WHERE NOT EXISTS (SELECT 1 FROM covered_points c WHERE c.Lon = r.Lon AND c.Lat = r.Lat)""",
                                             parts=("outline",))

REPORTS_ON_TRACT_BORDERS_SQL = check_sql(f"""
SELECT {ROW_SELECT} FROM reports r
WHERE EXISTS (SELECT 1 FROM covered_points c WHERE c.Lon = r.Lon AND c.Lat = r.Lat)
  AND NOT EXISTS (SELECT 1 FROM within w WHERE w.Lon = r.Lon AND w.Lat = r.Lat)""", parts=("outline",))

STORM_DAY_RANKING_SQL = check_sql("""
SELECT d.report_day, coalesce(x.located, 0) AS located, coalesce(x.covered, 0) AS covered,
       coalesce(x.tracts_hit, 0) AS tracts_hit
FROM (SELECT DISTINCT report_day FROM files WHERE report_day IS NOT NULL) d
LEFT JOIN (
  SELECT r.report_day, count(*) AS located,
         count(*) FILTER (WHERE c.Lon IS NOT NULL) AS covered,
         count(DISTINCT w.GEOID) AS tracts_hit
  FROM reports r
  LEFT JOIN covered_points c ON c.Lon = r.Lon AND c.Lat = r.Lat
  LEFT JOIN within w ON w.Lon = r.Lon AND w.Lat = r.Lat
  GROUP BY 1) x ON x.report_day = d.report_day
ORDER BY covered DESC, d.report_day""", parts=("outline",))

REPORT_DAY_MANIFEST_SQL = check_sql("""
SELECT d.feed, d.report_day, d.first_file_id, d.first_landed_at, d.deliveries,
       coalesce(n.n, 0) AS first_rows, coalesce(n.n, 0) = 0 AS header_only
FROM day_files d LEFT JOIN (SELECT file_id, count(*) AS n FROM hail_reports GROUP BY 1) n
ON n.file_id = d.first_file_id""", parts=())

DISSOLVE_COVERAGE_OUTLINE_SQL = check_sql("""
SELECT 'all' AS scope, ex1 AS x1, ey1 AS y1, ex2 AS x2, ey2 AS y2 FROM outline_all
UNION ALL
SELECT STATEFP AS scope, ex1, ey1, ex2, ey2 FROM outline_state""", parts=("outline",))

LATE_REPORT_IMPACT_SQL = check_sql("""
, latest_reports AS (
  SELECT d.report_day, r.* FROM hail_reports r JOIN day_files d ON r.file_id = d.latest_file_id
  WHERE r.Lat IS NOT NULL AND r.Lon IS NOT NULL),
latest_points AS (SELECT DISTINCT Lon, Lat FROM latest_reports),
latest_status AS (
  SELECT p.Lon, p.Lat, b.GEOID,
         bool_or((e.x2 - e.x1) * (p.Lat - e.y1) - (e.y2 - e.y1) * (p.Lon - e.x1) = 0
                 AND p.Lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.Lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
         sum(CASE WHEN ((e.y1 > p.Lat) <> (e.y2 > p.Lat))
                   AND (e.x2 - e.x1) * (p.Lat - e.y1) - (e.y2 - e.y1) * (p.Lon - e.x1) <> 0
                   AND (((e.x2 - e.x1) * (p.Lat - e.y1) - (e.y2 - e.y1) * (p.Lon - e.x1) > 0) = (e.y2 > e.y1))
                  THEN 1 ELSE 0 END) AS crossings
  FROM latest_points p JOIN boxes b ON p.Lon BETWEEN b.bx0 AND b.bx1 AND p.Lat BETWEEN b.by0 AND b.by1
  JOIN edges e ON e.GEOID = b.GEOID GROUP BY ALL),
latest_counts AS (
  SELECT r.report_day, s.GEOID, count(*) AS n FROM latest_reports r
  JOIN latest_status s ON s.Lon = r.Lon AND s.Lat = r.Lat WHERE NOT s.on_edge AND s.crossings % 2 = 1
  GROUP BY ALL),
first_counts AS (SELECT report_day, GEOID, count(*) AS n FROM located GROUP BY ALL)
SELECT coalesce(f.report_day, l.report_day) AS report_day, coalesce(f.GEOID, l.GEOID) AS GEOID,
       coalesce(f.n, 0) AS first_reports, coalesce(l.n, 0) AS latest_reports
FROM first_counts f FULL JOIN latest_counts l ON f.report_day = l.report_day AND f.GEOID = l.GEOID
WHERE coalesce(f.n, 0) <> coalesce(l.n, 0)""")


def feed_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed over the season: located first-delivery reports, how many the tract coverage holds,
    how many fall strictly inside a tract, and the covered share.

    Each feed reports one slice of the map, so a low share points at a feed
    whose reports mostly fall outside the loaded states.
    """
    ctx = HailContext(spark, tables_dir)
    c = _classified_counts(ctx, ["feed"])
    per_feed = c.groupBy("feed").agg(
        F.sum("_n").cast("long").alias("located"),
        F.sum(F.when(covered_all(), F.col("_n")).otherwise(F.lit(0))).cast("long").alias("covered"),
        F.sum(F.when(F.col("_loc.g").isNotNull(), F.col("_n")).otherwise(F.lit(0))).cast("long")
        .alias("within_tract"))
    return per_feed.withColumn("covered_share", F.col("covered") / F.col("located"))


# Hail size classes in hundredths of an inch: lower bound and label, smallest first.
SIZE_CLASSES = [(0, "under_1in"), (100, "1in_to_1.75in"), (175, "1.75in_to_2.75in"), (275, "2.75in_plus")]


def size_class(c="Size"):
    """Label of a positive hail size; ``unknown`` for a missing or non-positive size."""
    size = F.col(c)
    label = F.lit(None).cast("string")
    for bound, name in SIZE_CLASSES:
        label = F.when(size >= bound, F.lit(name)).otherwise(label)
    return F.when(size.isNull() | (size <= 0), F.lit("unknown")).otherwise(label)


def hail_size_class_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report day, state and hail size class: reports strictly inside kept tracts, tracts hit
    and the vehicle-owning households of those tracts (each tract once per class)."""
    ctx = HailContext(spark, tables_dir)
    from hailgrid.operators.tracts import ownership_households
    r = ctx.first_reports().withColumn("size_class", size_class())
    counts = count_reports_within(ctx.index, r, keys=("report_day", "size_class"))
    hh = ownership_households(ctx.t.ownership).groupBy("tract_geoid") \
        .agg(F.sum("households_with_vehicles").alias("hh"))
    j = counts.join(hh, counts["GEOID"] == hh["tract_geoid"], "left")
    return j.groupBy("report_day", "STATEFP", "size_class").agg(
        F.sum("reports").cast("long").alias("reports"),
        F.count(F.lit(1)).alias("tracts_hit"),
        F.sum(F.coalesce("hh", F.lit(0))).cast("long").alias("households_exposed"))


FEED_COVERAGE_SUMMARY_SQL = check_sql("""
SELECT r.feed, count(*) AS located, count(c.Lon) AS covered, count(w.GEOID) AS within_tract,
       count(c.Lon) / count(*) AS covered_share
FROM reports r
LEFT JOIN covered_points c ON c.Lon = r.Lon AND c.Lat = r.Lat
LEFT JOIN within w ON w.Lon = r.Lon AND w.Lat = r.Lat
GROUP BY r.feed""", parts=("outline",))

HAIL_SIZE_CLASS_EXPOSURE_SQL = check_sql("""
SELECT l.report_day, l.STATEFP, l.size_class, sum(l.n) AS reports, count(*) AS tracts_hit,
       CAST(sum(coalesce(h.hh, 0)) AS BIGINT) AS households_exposed
FROM (
  SELECT report_day, STATEFP, GEOID,
         CASE WHEN Size IS NULL OR Size <= 0 THEN 'unknown' WHEN Size >= 275 THEN '2.75in_plus'
              WHEN Size >= 175 THEN '1.75in_to_2.75in' WHEN Size >= 100 THEN '1in_to_1.75in'
              ELSE 'under_1in' END AS size_class,
         count(*) AS n
  FROM located GROUP BY ALL) l
LEFT JOIN (SELECT tract_geoid, sum(coalesce(households_with_1_vehicle, 0) + coalesce(households_with_2_vehicles, 0)
   + coalesce(households_with_3_vehicles, 0) + coalesce(households_with_4_vehicles, 0)
   + coalesce(households_with_5_vehicles, 0) + coalesce(households_with_6_vehicles, 0)
   + coalesce(households_with_7_vehicles, 0) + coalesce(households_with_8_or_more_vehicles, 0)) AS hh
   FROM ownership GROUP BY 1) h ON h.tract_geoid = l.GEOID
GROUP BY ALL""")
