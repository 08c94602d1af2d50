"""Tract scoring jobs: one day, the whole season, every day, rankings and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailgrid.operators.scoring import (
    PER_STATE_COLUMNS, SCORE_COLUMNS, attach_counts, count_reports_within, rank_positive,
    score_day, score_each_day, variant_rows,
)
from hailgrid.plans.context import DEFAULT_DAY, HailContext
from hailgrid.plans.sql_fragments import check_sql
from hailgrid.sources.reports import report_days


def _score(spark: SparkSession, tables_dir: str, day: str, variant: str,
           keep_geometry: bool = False) -> DataFrame:
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    income = t.income if variant == "per_state" else None
    return score_day(ctx.index, t.tracts, t.regions, t.ownership, income,
                     ctx.first_reports(day), variant, keep_geometry)


def score_tracts_per_state(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per-state variant for one report day: rounded densities, income and population density."""
    return _score(spark, tables_dir, day, "per_state")


def score_tracts_combined(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Combined variant for one report day: unrounded, undefined densities dropped."""
    return _score(spark, tables_dir, day, "combined")


def score_tracts_finite(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Finite variant for one report day: tracts without land area dropped."""
    return _score(spark, tables_dir, day, "finite")


def rank_risky_tracts(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Finite-variant tracts with positive risk for one day, highest score first (no limit)."""
    return rank_positive(score_tracts_finite(spark, tables_dir, day))


def rank_risky_tracts_combined(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Combined-variant tracts with positive risk for one day, infinite scores first."""
    return rank_positive(score_tracts_combined(spark, tables_dir, day))


def top_risky_tracts_per_state(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                               k: int = 10) -> DataFrame:
    """The k highest-risk finite-variant tracts of each state for one day, ranked 1..k.

    The ``rank <= k`` filter over a row-number window lets Spark insert a
    partial per-state limit before the shuffle, so a large state never moves
    more than k rows per map task.
    """
    scored = score_tracts_finite(spark, tables_dir, day).where(F.col("hail_risk_score") > 0)
    w = Window.partitionBy("STATEFP").orderBy(F.col("hail_risk_score").desc(), F.col("GEOID").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("STATEFP", F.col("rank").cast("int"), "GEOID", "hail_reports",
                "car_ownership_density", "hail_risk_score")


def season_tract_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite-variant scores on the whole season's first-delivery reports, ranked by risk."""
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    rows = variant_rows(t.tracts, t.regions, t.ownership, None, "finite")
    counts = count_reports_within(ctx.index, ctx.first_reports(), keys=())
    return attach_counts(rows, counts) \
        .select("GEOID", "STATEFP", "households_with_vehicles", "car_ownership_density",
                "hail_reports", "hail_risk_score") \
        .orderBy(F.col("hail_risk_score").desc(), F.col("GEOID").asc())


def county_exposure_summary(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's finite-variant scores rolled up to counties."""
    s = score_tracts_finite(spark, tables_dir, day).withColumn("COUNTYFP", F.substring("GEOID", 3, 3))
    hit = F.col("hail_reports") > 0
    return s.groupBy("STATEFP", "COUNTYFP").agg(
        F.count(F.lit(1)).alias("tract_rows"),
        F.count_distinct(F.when(hit, F.col("GEOID"))).alias("tracts_hit"),
        F.sum("hail_reports").cast("long").alias("reports"),
        F.sum(F.when(hit, F.col("households_with_vehicles")).otherwise(F.lit(0))).cast("long")
        .alias("households_exposed"),
        F.sum("hail_risk_score").alias("risk_total"))


def _close(a, b, rel: float = 1e-9):
    """Null-safe equality of doubles within a relative tolerance (infinities equal themselves)."""
    both = a.isNotNull() & b.isNotNull()
    near = (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return (a.isNull() & b.isNull()) | (both & F.coalesce(near, F.lit(False)))


def score_variant_differences(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Tracts where the three variants disagree on presence (row count) or on the largest score."""
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    reports = ctx.first_reports(day)
    counts = count_reports_within(ctx.index, reports, keys=())
    parts = []
    for variant, income in (("per_state", t.income), ("combined", None), ("finite", None)):
        rows = variant_rows(t.tracts, t.regions, t.ownership, income, variant)
        scored = attach_counts(rows, counts)
        parts.append(scored.groupBy("GEOID").agg(
            F.count(F.lit(1)).alias(f"{variant}_rows"),
            F.max("hail_risk_score").alias(f"{variant}_score")))
    j = parts[0].join(parts[1], "GEOID", "full").join(parts[2], "GEOID", "full")
    for v in ("per_state", "combined", "finite"):
        j = j.withColumn(f"{v}_rows", F.coalesce(f"{v}_rows", F.lit(0)).cast("long"))
    same = ((F.col("per_state_rows") == F.col("combined_rows"))
            & (F.col("combined_rows") == F.col("finite_rows"))
            & _close(F.col("per_state_score"), F.col("combined_score"))
            & _close(F.col("combined_score"), F.col("finite_score")))
    return j.where(~same).select("GEOID", "per_state_rows", "combined_rows", "finite_rows",
                                 "per_state_score", "combined_score", "finite_score")


def enrich_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reusable tract dimension: kept tracts with households, land area, densities and income."""
    from hailgrid.operators.tracts import enrich_tracts as enrich
    t = HailContext(spark, tables_dir).t
    return enrich(t.tracts, t.regions, t.ownership, t.income).select(
        "GEOID", "STATEFP", "COUNTYFP", "ALAND", "households_with_vehicles", "land_area_km2",
        "car_ownership_density", "per_capita_income", "median_income", "total_population",
        "population_density")


def days_array(days: DataFrame):
    """Literal array of the report days of a table (a season has a few hundred)."""
    days = sorted(r["report_day"] for r in days.select("report_day").distinct().collect())
    if not days:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(d) for d in days])


def score_every_day(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    """Variant scores of every kept tract for every dated report day at once.

    The tract rows are repeated per day, as the output is dense by definition.
    """
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    income = t.income if variant == "per_state" else None
    rows = variant_rows(t.tracts, t.regions, t.ownership, income, variant)
    counts = count_reports_within(ctx.index, ctx.first_reports(), keys=("report_day",))
    cols = PER_STATE_COLUMNS if variant == "per_state" else SCORE_COLUMNS
    return score_each_day(rows, counts, days_array(report_days(t.report_files))).select("report_day", *cols)


def daily_tract_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined-variant scores of every kept tract for each day with a delivered file."""
    return score_every_day(spark, tables_dir, "combined").select(
        "report_day", "GEOID", "STATEFP", "households_with_vehicles", "land_area_km2",
        "car_ownership_density", "hail_reports", "hail_risk_score")


def backfill_per_state_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state scores of every delivered report day of the season."""
    return score_every_day(spark, tables_dir, "per_state").select(
        "report_day", "GEOID", "STATEFP", "households_with_vehicles", "car_ownership_density",
        "per_capita_income", "median_income", "total_population", "population_density",
        "hail_reports", "hail_risk_score")


__all__ = [
    "score_tracts_per_state", "score_tracts_combined", "score_tracts_finite", "rank_risky_tracts",
    "rank_risky_tracts_combined", "top_risky_tracts_per_state", "season_tract_scores",
    "county_exposure_summary", "score_variant_differences", "enrich_tracts", "daily_tract_scores",
    "backfill_per_state_scores", "score_every_day",
]


# Check SQL of the jobs above, used by the test suite (DuckDB dialect).
SCORE_TRACTS_COMBINED_SQL = check_sql(
    "SELECT GEOID, STATEFP, ALAND, households_with_vehicles, land_area_km2, car_ownership_density, "
    "hail_reports, hail_risk_score FROM combined_scores", DEFAULT_DAY, ("scores",))

SCORE_TRACTS_FINITE_SQL = check_sql(
    "SELECT GEOID, STATEFP, ALAND, households_with_vehicles, land_area_km2, car_ownership_density, "
    "hail_reports, hail_risk_score FROM finite_scores", DEFAULT_DAY, ("scores",))

RANK_RISKY_TRACTS_SQL = check_sql(
    "SELECT GEOID, hail_reports, car_ownership_density, hail_risk_score FROM finite_scores "
    "WHERE hail_risk_score > 0 ORDER BY hail_risk_score DESC, GEOID", DEFAULT_DAY, ("scores",))

RANK_RISKY_TRACTS_COMBINED_SQL = check_sql(
    "SELECT GEOID, hail_reports, car_ownership_density, hail_risk_score FROM combined_scores "
    "WHERE hail_risk_score > 0 ORDER BY hail_risk_score DESC, GEOID", DEFAULT_DAY, ("scores",))

TOP_RISKY_TRACTS_PER_STATE_SQL = check_sql(
    "SELECT STATEFP, CAST(rank AS INTEGER) AS rank, GEOID, hail_reports, car_ownership_density, hail_risk_score "
    "FROM (SELECT *, row_number() OVER (PARTITION BY STATEFP ORDER BY hail_risk_score DESC, GEOID) AS rank "
    "FROM finite_scores WHERE hail_risk_score > 0) WHERE rank <= 10", DEFAULT_DAY, ("scores",))

COUNTY_EXPOSURE_SUMMARY_SQL = check_sql(
    "SELECT STATEFP, substr(GEOID, 3, 3) AS COUNTYFP, count(*) AS tract_rows, "
    "count(DISTINCT CASE WHEN hail_reports > 0 THEN GEOID END) AS tracts_hit, "
    "CAST(sum(hail_reports) AS BIGINT) AS reports, "
    "CAST(sum(CASE WHEN hail_reports > 0 THEN households_with_vehicles ELSE 0 END) AS BIGINT) AS households_exposed, "
    "sum(hail_risk_score) AS risk_total FROM finite_scores GROUP BY 1, 2", DEFAULT_DAY, ("scores",))

SEASON_TRACT_SCORES_SQL = check_sql(
    "SELECT GEOID, STATEFP, households_with_vehicles, car_ownership_density, hail_reports, hail_risk_score "
    "FROM finite_scores ORDER BY hail_risk_score DESC, GEOID", None, ("scores",))

SCORE_TRACTS_PER_STATE_SQL = check_sql(
    "SELECT GEOID, STATEFP, ALAND, households_with_vehicles, land_area_km2, car_ownership_density, "
    "per_capita_income, median_income, total_population, population_density, hail_reports, hail_risk_score "
    "FROM per_state_scores", DEFAULT_DAY, ("per_state",))

ENRICH_TRACTS_SQL = check_sql("""
SELECT e.GEOID, e.STATEFP, e.COUNTYFP, e.ALAND, e.households_with_vehicles, e.land_area_km2,
       CASE WHEN e.land_area_km2 = 0 AND e.households_with_vehicles > 0 THEN CAST('inf' AS DOUBLE)
            WHEN e.land_area_km2 = 0 AND e.households_with_vehicles < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN e.land_area_km2 = 0 THEN NULL
            ELSE e.households_with_vehicles / e.land_area_km2 END AS car_ownership_density,
       i.per_capita_income, i.median_income, i.total_population,
       CASE WHEN i.total_population IS NULL THEN NULL
            WHEN e.land_area_km2 = 0 AND i.total_population > 0 THEN CAST('inf' AS DOUBLE)
            WHEN e.land_area_km2 = 0 AND i.total_population < 0 THEN CAST('-inf' AS DOUBLE)
            WHEN e.land_area_km2 = 0 THEN NULL
            ELSE i.total_population / e.land_area_km2 END AS population_density
FROM enriched e LEFT JOIN income i ON i.tract_geoid = e.GEOID""", DEFAULT_DAY, ("scores",))

DAILY_TRACT_SCORES_SQL = check_sql("""
, days AS (SELECT DISTINCT report_day FROM files WHERE report_day IS NOT NULL),
day_counts AS (SELECT report_day, GEOID, count(*) AS n FROM located GROUP BY ALL)
SELECT d.report_day, c.GEOID, c.STATEFP, c.households_with_vehicles, c.land_area_km2, c.car_ownership_density,
       CAST(coalesce(n.n, 0) * c.nrows AS BIGINT) AS hail_reports,
       CASE WHEN isnan(coalesce(n.n, 0) * c.nrows * c.car_ownership_density) THEN NULL
            ELSE coalesce(n.n, 0) * c.nrows * c.car_ownership_density END AS hail_risk_score
FROM days d CROSS JOIN combined c
LEFT JOIN day_counts n ON n.report_day = d.report_day AND n.GEOID = c.GEOID""", None, ("scores",))

BACKFILL_PER_STATE_SCORES_SQL = check_sql("""
, days AS (SELECT DISTINCT report_day FROM files WHERE report_day IS NOT NULL),
day_counts AS (SELECT report_day, GEOID, count(*) AS n FROM located GROUP BY ALL)
SELECT d.report_day, p.GEOID, p.STATEFP, p.households_with_vehicles, p.car_ownership_density,
       p.per_capita_income, p.median_income, p.total_population, p.population_density,
       CAST(coalesce(n.n, 0) * p.nrows AS BIGINT) AS hail_reports,
       CASE WHEN isnan(coalesce(n.n, 0) * p.nrows * p.car_ownership_density) THEN NULL
            ELSE coalesce(n.n, 0) * p.nrows * p.car_ownership_density END AS hail_risk_score
FROM days d CROSS JOIN per_state_dens p
LEFT JOIN day_counts n ON n.report_day = d.report_day AND n.GEOID = p.GEOID""", None, ("per_state",))

SCORE_VARIANT_DIFFERENCES_SQL = check_sql("""
, v AS (
  SELECT GEOID, 'p' AS variant, count(*) AS n, max(hail_risk_score) AS s FROM per_state_scores GROUP BY 1
  UNION ALL SELECT GEOID, 'c', count(*), max(hail_risk_score) FROM combined_scores GROUP BY 1
  UNION ALL SELECT GEOID, 'f', count(*), max(hail_risk_score) FROM finite_scores GROUP BY 1),
w AS (
  SELECT GEOID,
         coalesce(max(n) FILTER (WHERE variant = 'p'), 0) AS per_state_rows,
         coalesce(max(n) FILTER (WHERE variant = 'c'), 0) AS combined_rows,
         coalesce(max(n) FILTER (WHERE variant = 'f'), 0) AS finite_rows,
         max(s) FILTER (WHERE variant = 'p') AS per_state_score,
         max(s) FILTER (WHERE variant = 'c') AS combined_score,
         max(s) FILTER (WHERE variant = 'f') AS finite_score
  FROM v GROUP BY GEOID)
SELECT * FROM w
WHERE NOT (per_state_rows = combined_rows AND combined_rows = finite_rows
  AND ((per_state_score IS NULL AND combined_score IS NULL)
       OR (per_state_score IS NOT NULL AND combined_score IS NOT NULL
           AND (per_state_score = combined_score
                OR abs(per_state_score - combined_score)
                   <= 1e-9 * greatest(abs(per_state_score), abs(combined_score)))))
  AND ((combined_score IS NULL AND finite_score IS NULL)
       OR (combined_score IS NOT NULL AND finite_score IS NOT NULL
           AND (combined_score = finite_score
                OR abs(combined_score - finite_score) <= 1e-9 * greatest(abs(combined_score), abs(finite_score))))))""",
                                          DEFAULT_DAY, ("per_state",))
