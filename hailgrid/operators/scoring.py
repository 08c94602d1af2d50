"""Hail exposure scoring in three variants.

* ``per_state`` -- densities filled (missing -> 0) and rounded half-even to
  two decimals before scoring, income and population density attached.
* ``combined``  -- unrounded densities; rows whose density is undefined
  (0 households on 0 land) are dropped, infinite densities kept.
* ``finite``    -- as combined, but tracts without land area are dropped, so
  every density and score is finite.

``hail_reports`` of a row is the number of reports strictly inside its tract
times the number of rows the tract has after the attribute joins (a tract
with k ownership rows is matched k times by every report), and the score is
``hail_reports * density`` with ``0 * inf`` reported as missing.

Reports are counted before they meet the tracts: identical positions of a
day collapse in a map-side partial aggregate, so a storm that piles
thousands of reports onto one spot costs one point-in-polygon test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.columns import (
    fill_and_round, fill_count, hail_risk_score, is_finite,
)
from hailgrid.operators.spatial import SpatialIndex
from hailgrid.operators.tracts import enrich_tracts, with_row_multiplicity

VARIANTS = ("per_state", "combined", "finite")

SCORE_COLUMNS = ["GEOID", "STATEFP", "ALAND", "households_with_vehicles", "land_area_km2",
                 "car_ownership_density", "hail_reports", "hail_risk_score"]

PER_STATE_COLUMNS = ["GEOID", "STATEFP", "ALAND", "households_with_vehicles", "land_area_km2",
                     "car_ownership_density", "per_capita_income", "median_income",
                     "total_population", "population_density", "hail_reports", "hail_risk_score"]


def count_reports_within(index: SpatialIndex, reports: DataFrame, keys=("report_day",)) -> DataFrame:
    """Report rows strictly inside each tract, per ``keys``: columns ``*keys, GEOID, STATEFP, reports``.

    Positions are pre-aggregated per key so each distinct position is
    located once; repeated rows are all counted.
    """
    pre = reports.groupBy(*keys, "Lon", "Lat").agg(F.count(F.lit(1)).alias("_n"))
    # A filter on the location would be moved below the aggregate and plan the containment test twice.
    located = index.classify(pre).select(*keys, F.col("_loc.g").alias("GEOID"), F.col("_loc.st").alias("STATEFP"), "_n")
    inside = F.when(F.col("GEOID").isNotNull(), F.col("_n"))
    return located.groupBy(*keys, "GEOID", "STATEFP").agg(F.sum(inside).alias("reports")).where("reports > 0")


def variant_rows(tracts: DataFrame, regions: DataFrame, ownership: DataFrame,
                 income: DataFrame | None, variant: str, keep_geometry: bool = False) -> DataFrame:
    """Tract rows of a scoring variant before reports are counted (densities final)."""
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")
    e = enrich_tracts(tracts, regions, ownership, income if variant == "per_state" else None,
                      keep_geometry=keep_geometry)
    if variant == "per_state":
        e = e.withColumn("car_ownership_density", fill_and_round("car_ownership_density")) \
             .withColumn("population_density", fill_and_round("population_density"))
    elif variant == "combined":
        e = e.where(F.col("car_ownership_density").isNotNull())
    else:
        e = e.where((F.col("ALAND") != 0) & is_finite("car_ownership_density"))
    return with_row_multiplicity(e, "_rows")


def attach_counts(rows: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Left-join per-tract counts (``reports``) and compute ``hail_reports`` and the score."""
    if counts is None:
        return _with_score(rows.withColumn("reports", F.lit(None).cast("long")))
    return _with_score(rows.join(counts.select("GEOID", "reports"), "GEOID", "left"))


def _with_score(rows: DataFrame) -> DataFrame:
    r = rows.withColumn("hail_reports", fill_count("reports") * F.col("_rows"))
    return r.withColumn("hail_risk_score", hail_risk_score("hail_reports", "car_ownership_density")) \
            .drop("reports", "_rows")


def score_each_day(rows: DataFrame, counts: DataFrame, days: Column) -> DataFrame:
    """:func:`attach_counts` for every day in the array ``days``: each tract row once a day, with the counts of that day.

    A tract gets the counts of all its days before its rows are repeated, so the many repeated rows meet no join.
    There are hundreds of them for each row, far more than its size tells, so rows are first dealt to all tasks.
    """
    by_day = counts.groupBy("GEOID").agg(F.map_from_entries(F.collect_list(F.struct("report_day", "reports"))).alias("_by_day"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = rows.join(by_day, "GEOID", "left").repartition(tasks).withColumn("report_day", F.explode(days))
    return _with_score(repeated.withColumn("reports", F.col("_by_day")[F.col("report_day")]).drop("_by_day"))


def score_day(index: SpatialIndex, tracts: DataFrame, regions: DataFrame, ownership: DataFrame,
              income: DataFrame | None, day_reports: DataFrame, variant: str,
              keep_geometry: bool = False) -> DataFrame:
    """Score the variant's tract rows against one day's located reports."""
    rows = variant_rows(tracts, regions, ownership, income, variant, keep_geometry)
    counts = count_reports_within(index, day_reports, keys=())
    cols = PER_STATE_COLUMNS if variant == "per_state" else SCORE_COLUMNS
    if keep_geometry:
        cols = cols + ["geometry"]
    return attach_counts(rows, counts).select(*cols)


def rank_positive(scored: DataFrame) -> DataFrame:
    """Rows with positive risk, highest score first, then GEOID (null is not positive, +inf is)."""
    return scored.where(F.col("hail_risk_score") > 0) \
        .select("GEOID", "hail_reports", "car_ownership_density", "hail_risk_score") \
        .orderBy(F.col("hail_risk_score").desc(), F.col("GEOID").asc())
