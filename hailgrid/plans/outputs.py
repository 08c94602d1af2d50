"""Saved outputs: writing scored tracts and covered reports, reusing and reloading them.

Parquet is the working format (partitioned by state or report day); GeoJSON
feature collections are written next to it for exchange with map tools.
Each run of a saving job writes a new version folder (``run=<time>-<id>``)
below the output's folder and readers take the newest complete version, so
no run deletes earlier outputs.  The per-day score tables are the
exception: they replace exactly the days a run recomputes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.operators.scoring import PER_STATE_COLUMNS, SCORE_COLUMNS, score_day
from hailgrid.plans.context import DEFAULT_DAY, HailContext
from hailgrid.plans.coverage import COVERED_COLUMNS, covered_reports_combined, covered_reports_per_state
from hailgrid.plans.maps import tract_centroids
from hailgrid.plans.quality import missing_value_profile
from hailgrid.plans.scores import score_every_day
from hailgrid.plans.sql_fragments import check_sql
from hailgrid.session import work_dir
from hailgrid.sources.geojson import (
    point_geometry, polygon_geometry, read_feature_collections, write_feature_collections,
)
from hailgrid.sources.sinks import (
    latest_complete_version, new_version, path_exists, read_parquet, save_table, write_partitions,
    write_table,
)

COMBINED = "combined"
PER_STATE = "per_state"


def day_dir(out_dir: str, variant: str, day: str) -> str:
    """Folder holding the versions of one variant's outputs for one day."""
    return os.path.join(out_dir, variant, f"day={day}")


def run_per_state(spark: SparkSession, tables_dir: str, out_dir: str, day: str = DEFAULT_DAY) -> dict:
    """Per-state scoring for one day, saved per state.

    Writes scored tracts (Parquet and GeoJSON with geometry, one folder per
    state), covered reports per state (an empty collection for a state
    without reports) and the missing-value profile.
    """
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    base = new_version(day_dir(out_dir, PER_STATE, day))
    scored = score_day(ctx.index, t.tracts, t.regions, t.ownership, t.income, ctx.first_reports(day),
                       "per_state", keep_geometry=True)
    paths = {k: os.path.join(base, k) for k in ("scored_tracts", "covered_reports", "missing_profile",
                                                 "scored_tracts_geojson", "covered_reports_geojson")}
    save_table(scored, paths["scored_tracts"], "STATEFP")
    saved = read_parquet(spark, paths["scored_tracts"])
    states = t.regions.select(F.col("statefp"))
    write_feature_collections(saved, paths["scored_tracts_geojson"], polygon_geometry(),
                              [c for c in PER_STATE_COLUMNS if c != "STATEFP"], "scored_tracts",
                              partition_col="STATEFP",
                              partition_values=states.withColumnRenamed("statefp", "STATEFP"))
    covered = covered_reports_per_state(spark, tables_dir, day)
    save_table(covered, paths["covered_reports"], "statefp")
    write_feature_collections(read_parquet(spark, paths["covered_reports"]), paths["covered_reports_geojson"],
                              point_geometry(), COVERED_COLUMNS, "covered_reports",
                              partition_col="statefp", partition_values=states)
    missing_value_profile(saved.drop("geometry"), "STATEFP", PER_STATE_COLUMNS) \
        .write.mode("errorifexists").parquet(paths["missing_profile"])
    return paths


def run_combined(spark: SparkSession, tables_dir: str, out_dir: str, day: str = DEFAULT_DAY) -> dict:
    """Combined scoring for one day, saved for all states together (Parquet and GeoJSON)."""
    ctx = HailContext(spark, tables_dir)
    t = ctx.t
    base = new_version(day_dir(out_dir, COMBINED, day))
    paths = {k: os.path.join(base, k) for k in ("scored_tracts", "covered_reports",
                                                 "scored_tracts_geojson", "covered_reports_geojson")}
    scored = score_day(ctx.index, t.tracts, t.regions, t.ownership, None, ctx.first_reports(day),
                       "combined", keep_geometry=True)
    save_table(scored, paths["scored_tracts"])
    saved = read_parquet(spark, paths["scored_tracts"])
    write_feature_collections(saved, paths["scored_tracts_geojson"], polygon_geometry(),
                              SCORE_COLUMNS, "gdf_all_with_hail_risk")
    save_table(covered_reports_combined(spark, tables_dir, day), paths["covered_reports"])
    write_feature_collections(read_parquet(spark, paths["covered_reports"]), paths["covered_reports_geojson"],
                              point_geometry(), COVERED_COLUMNS, "hail_points")
    return paths


def score_per_state_saved(spark: SparkSession, tables_dir: str, out_dir: str | None = None, day: str = DEFAULT_DAY) -> DataFrame:
    """Score a day per state, save scored tracts and covered reports (:func:`run_per_state`), and read the tracts back."""
    return read_parquet(spark, run_per_state(spark, tables_dir, out_dir or work_dir(spark, "per-state"), day)["scored_tracts"]) \
        .select(*PER_STATE_COLUMNS)


def score_combined_saved(spark: SparkSession, tables_dir: str, out_dir: str | None = None, day: str = DEFAULT_DAY) -> DataFrame:
    """Score a day for all states, save scored tracts and covered reports (:func:`run_combined`), and read the tracts back."""
    return read_parquet(spark, run_combined(spark, tables_dir, out_dir or work_dir(spark, "combined"), day)["scored_tracts"]) \
        .select(*SCORE_COLUMNS)


def load_or_compute_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           day: str = DEFAULT_DAY, refresh: bool = False) -> DataFrame:
    """Combined scores for a day, reused from ``out_dir`` when both saved outputs are complete.

    A partial save (either output missing or without its success marker)
    counts as absent; ``refresh`` forces recomputation.  Both outputs are
    written before the tracts are returned.
    """
    target = out_dir or work_dir(spark, "scores")
    saved = None if refresh else latest_complete_version(
        spark, day_dir(target, COMBINED, day), ("scored_tracts", "covered_reports"))
    if saved is None:
        tracts_path = run_combined(spark, tables_dir, target, day)["scored_tracts"]
    else:
        tracts_path = os.path.join(saved, "scored_tracts")
    return read_parquet(spark, tracts_path).select(*SCORE_COLUMNS)


def reload_scored_with_income(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              day: str = DEFAULT_DAY, states=None) -> DataFrame:
    """Reload saved per-state tracts and attach the current income measures, recomputing no score.

    Reads the saved outputs of the requested states that exist (all when
    ``states`` is None); none at all is an error.  When ``out_dir`` is not
    given the per-state outputs are first produced in a fresh work folder.
    """
    ctx = HailContext(spark, tables_dir)
    if out_dir is None:
        out_dir = work_dir(spark, "per-state")
        run_per_state(spark, tables_dir, out_dir, day)
    version = latest_complete_version(spark, day_dir(out_dir, PER_STATE, day), ("scored_tracts",))
    if version is None:
        raise FileNotFoundError(f"no saved per-state outputs for {day} under {out_dir}")
    saved = read_parquet(spark, os.path.join(version, "scored_tracts"))
    if states is not None:
        saved = saved.where(F.col("STATEFP").isin(list(states)))
        if saved.isEmpty():
            raise FileNotFoundError(f"no saved scores of the states {', '.join(states)} for {day} under {out_dir}")
    income = ctx.t.income.select(F.col("tract_geoid").alias("_key"), "per_capita_income", "median_income",
                                 "total_population")
    kept = saved.select("GEOID", "STATEFP", "car_ownership_density", "population_density",
                        "hail_reports", "hail_risk_score")
    return kept.join(income, F.col("GEOID") == F.col("_key"), "left").drop("_key")


def reload_covered_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           day: str = DEFAULT_DAY, states=None) -> DataFrame:
    """The covered reports saved per state for a day, unioned; a state without reports adds no rows.

    When ``out_dir`` is not given the per-state outputs are first produced in a fresh work folder.
    Asking only for states that were not saved is an error.
    """
    if out_dir is None:
        out_dir = work_dir(spark, "per-state")
        run_per_state(spark, tables_dir, out_dir, day)
    version = latest_complete_version(spark, day_dir(out_dir, PER_STATE, day), ("covered_reports",))
    if version is None:
        raise FileNotFoundError(f"no saved per-state reports for {day} under {out_dir}")
    if states is not None and not any(
            path_exists(spark, os.path.join(version, "covered_reports_geojson", f"statefp={s}")) for s in states):
        raise FileNotFoundError(f"no saved reports of the states {', '.join(states)} for {day} under {out_dir}")
    df = read_parquet(spark, os.path.join(version, "covered_reports")).select("statefp", *COVERED_COLUMNS)
    return df if states is None else df.where(F.col("statefp").isin(list(states)))


def read_scored_feature_collections(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    day: str = DEFAULT_DAY) -> DataFrame:
    """Saved combined feature collections (scored tracts and covered reports) read back into rows.

    Returns one row per feature with the collection name, the properties
    as a map, the geometry type and the decoded geometry.
    """
    target = out_dir or work_dir(spark, "feature-collections")
    base = latest_complete_version(spark, day_dir(target, COMBINED, day),
                                   ("scored_tracts_geojson", "covered_reports_geojson"))
    if base is None:
        base = os.path.dirname(run_combined(spark, tables_dir, target, day)["scored_tracts"])
    tracts = read_feature_collections(spark, os.path.join(base, "scored_tracts_geojson"))
    reports = read_feature_collections(spark, os.path.join(base, "covered_reports_geojson"))
    return tracts.unionByName(reports)


def write_centroid_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One centroid point per clipped tract, saved as a point collection per state.

    States without tracts get an empty collection.  Returns the centroid rows.
    """
    ctx = HailContext(spark, tables_dir)
    target = new_version(out_dir or work_dir(spark, "centroids"))
    rows_path = os.path.join(target, "centroids")
    save_table(tract_centroids(spark, tables_dir), rows_path)
    saved = read_parquet(spark, rows_path)
    states = ctx.t.regions.select(F.col("statefp").alias("STATEFP"))
    write_feature_collections(saved, os.path.join(target, "centroids_geojson"),
                              point_geometry("centroid_lon", "centroid_lat"), ["GEOID", "STATEFP"],
                              "centroids", partition_col="STATEFP", partition_values=states)
    return saved.select("STATEFP", "GEOID", "centroid_lon", "centroid_lat", "srid")


def write_tract_dimension(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Save the enriched tract dimension clustered by GEOID (range-partitioned and sorted)."""
    from hailgrid.plans.scores import enrich_tracts
    path = new_version(os.path.join(out_dir, "tract_dimension"))
    write_table(enrich_tracts(spark, tables_dir), path, sort_cols=("GEOID",))
    return path


def write_daily_scores(spark: SparkSession, tables_dir: str, out_dir: str, variant: str = COMBINED) -> str:
    """Save every day's scores partitioned by ``report_day``, replacing only the days recomputed."""
    path = os.path.join(out_dir, f"daily_{variant}_scores")
    # A day holds one row per tract row, a bounded amount: one writer per day keeps files few.
    write_partitions(score_every_day(spark, tables_dir, variant).repartition("report_day"), path, ["report_day"])
    return path


def backfill_per_state(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Per-state scores of every delivered day, saved by report day and state.

    Re-running replaces whole (day, state) partitions, never mixing two runs
    within a day.
    """
    path = os.path.join(out_dir, "per_state_scores")
    scores = score_every_day(spark, tables_dir, PER_STATE).repartition("report_day", "STATEFP")
    write_partitions(scores, path, ["report_day", "STATEFP"])
    return path


def daily_tract_scores_saved(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily combined scores and read them back."""
    target = out_dir or work_dir(spark, "daily-scores")
    path = write_daily_scores(spark, tables_dir, target)
    return read_parquet(spark, path).select(
        "report_day", "GEOID", "STATEFP", "households_with_vehicles", "land_area_km2",
        "car_ownership_density", "hail_reports", "hail_risk_score")


def backfill_per_state_saved(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the per-state scores of every delivered day and read the saved rows back."""
    target = out_dir or work_dir(spark, "backfill")
    path = backfill_per_state(spark, tables_dir, target)
    return read_parquet(spark, path).select(
        "report_day", "GEOID", "STATEFP", "households_with_vehicles", "car_ownership_density",
        "per_capita_income", "median_income", "total_population", "population_density",
        "hail_reports", "hail_risk_score")


def tract_dimension_saved(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the tract dimension keyed by GEOID and read it back."""
    target = out_dir or work_dir(spark, "tract-dimension")
    return read_parquet(spark, write_tract_dimension(spark, tables_dir, target))


# Check SQL of the jobs above, used by the test suite (DuckDB dialect).
RELOAD_SCORED_WITH_INCOME_SQL = check_sql("""
SELECT p.GEOID, p.STATEFP, p.car_ownership_density, p.population_density, p.hail_reports, p.hail_risk_score,
       i.per_capita_income, i.median_income, i.total_population
FROM per_state_scores p LEFT JOIN income i ON i.tract_geoid = p.GEOID""", DEFAULT_DAY, ("per_state",))
