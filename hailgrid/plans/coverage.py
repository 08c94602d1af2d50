"""Report outputs: reports inside the coverage of the scored tracts, overall or per state.

Coverage is the interior of the union of the tract polygons: strictly
inside one tract, or on a border shared by two covered tracts, but never on
the union's outline.  It is decided per report against the grid index whose
edges carry outline flags, so no polygon union is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.operators.spatial import covered_subset, covering_states
from hailgrid.plans.context import DEFAULT_DAY, HailContext
from hailgrid.plans.sql_fragments import check_sql, combined_coverage_ctes
from hailgrid.sources.tables import REPORT_COLUMNS

COVERED_COLUMNS = ["feed", "file_id", *REPORT_COLUMNS]


def covered_reports_combined(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's reports inside the coverage of the combined variant's tracts, with their SRID."""
    ctx = HailContext(spark, tables_dir)
    c = ctx.combined_coverage_index.classify_rows(ctx.first_reports(day))
    return c.where(covered_subset()).select(*COVERED_COLUMNS, F.lit(4269).alias("srid"))


def covered_reports_combined_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report day's reports inside the coverage of the combined variant's tracts."""
    ctx = HailContext(spark, tables_dir)
    c = ctx.combined_coverage_index.classify_rows(ctx.first_reports())
    return c.where(covered_subset()).select("report_day", *COVERED_COLUMNS)


def covered_reports_per_state(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """For each state, the day's reports inside the coverage of that state's clipped tracts.

    A report on the border between two states lies on both states'
    outlines and belongs to neither.
    """
    ctx = HailContext(spark, tables_dir)
    c = ctx.coverage_index.classify_rows(ctx.first_reports(day))
    return c.select(F.explode(covering_states()).alias("statefp"), *COVERED_COLUMNS)


# Check SQL of the jobs above, used by the test suite (DuckDB dialect).
_EIGHT = "Time, Size, Location, County, State, Lat, Lon, Comments"

COVERED_REPORTS_PER_STATE_SQL = check_sql(f"""
SELECT c.STATEFP AS statefp, r.feed, r.file_id, {_EIGHT.replace('Lat, Lon', 'r.Lat, r.Lon')}
FROM reports r JOIN covered_state_points c ON c.Lon = r.Lon AND c.Lat = r.Lat""", DEFAULT_DAY, ("outline",))

COVERED_REPORTS_COMBINED_SQL = check_sql(f"""
, {combined_coverage_ctes()}
SELECT r.feed, r.file_id, {_EIGHT.replace('Lat, Lon', 'r.Lat, r.Lon')}, 4269 AS srid
FROM reports r JOIN c_covered_points c ON c.Lon = r.Lon AND c.Lat = r.Lat""", DEFAULT_DAY, ("outline", "scores"))

STREAM_COVERED_REPORTS_SQL = check_sql(f"""
, {combined_coverage_ctes()}
SELECT r.report_day, r.feed, r.file_id, {_EIGHT.replace('Lat, Lon', 'r.Lat, r.Lon')}
FROM reports r JOIN c_covered_points c ON c.Lon = r.Lon AND c.Lat = r.Lat""", None, ("outline", "scores"))
