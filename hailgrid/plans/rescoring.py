"""The nightly run: score the report days that newly landed files change, and leave all others alone.

Below the output folder stand ``scores`` and ``covered_reports``, both by report day, and in versions the ``manifest``,
the first delivery of each feed and day that they were made from.  Comparing it with the files known now gives
the changed days.  Only their reports are read and only their partitions written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.columns import align_srid
from hailgrid.operators.scoring import PER_STATE_COLUMNS, count_reports_within, score_each_day, variant_rows
from hailgrid.operators.spatial import covering_states
from hailgrid.plans.context import HailContext
from hailgrid.plans.coverage import COVERED_COLUMNS
from hailgrid.plans.scores import days_array
from hailgrid.session import work_dir
from hailgrid.sources.reports import first_delivery_files
from hailgrid.sources.sinks import latest_complete_version, new_version, read_parquet, save_table, write_partitions


def score_files(ctx: HailContext, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-state scores and covered reports of the days in ``files`` (``file_id, feed, report_day``), from these files alone."""
    t = ctx.t
    # Reports come in degrees; tracts in any other system would match nothing, so they fail the run.
    t.tracts.select("srid").distinct().select(align_srid("srid", 4326)).collect()
    bounds = files.agg(F.min("file_id"), F.max("file_id")).first()
    reports = t.hail_reports.where("Lat IS NOT NULL AND Lon IS NOT NULL")
    reports = reports.where(F.lit(False) if bounds[0] is None else F.col("file_id").between(*bounds)).join(files, "file_id")
    rows = variant_rows(t.tracts, t.regions, t.ownership, t.income, "per_state")
    scores = score_each_day(rows, count_reports_within(ctx.index, reports), days_array(files)).select("report_day", *PER_STATE_COLUMNS)
    covered = ctx.coverage_index.classify_rows(reports).select("report_day", F.explode(covering_states()).alias("statefp"), *COVERED_COLUMNS)
    return scores, covered


def rescore(spark: SparkSession, tables_dir: str, out_dir: str, now: str) -> DataFrame:
    """Bring the saved days below ``out_dir`` up to the files landed by ``now``; returns the new rows of changed days.

    ``previous_reports`` is a row's ``hail_reports`` before the run, null for a day that wasn't saved.  A run that
    fails may leave changed days without a new manifest; the next one then does them again.
    """
    ctx = HailContext(spark, tables_dir)
    landed = ctx.t.report_files.where(F.col("landed_at") <= F.lit(now).cast(ctx.t.report_files.schema["landed_at"].dataType))
    base = new_version(os.path.join(out_dir, "runs"))
    save_table(first_delivery_files(landed), os.path.join(base, "manifest"))
    manifest = read_parquet(spark, os.path.join(base, "manifest"))
    last = latest_complete_version(spark, os.path.join(out_dir, "runs"), ("manifest", "done"))
    changed = manifest
    if last is not None:
        known = read_parquet(spark, os.path.join(last, "manifest"))
        days = manifest.join(known, ["file_id", "feed", "report_day"], "left_anti").select("report_day").distinct()
        changed = manifest.join(days, "report_day", "left_semi")

    scores, covered = score_files(ctx, changed.select("file_id", "feed", "report_day"))
    paths = {name: os.path.join(out_dir, name) for name in ("scores", "covered_reports")}
    changed_days = changed.select("report_day").distinct()
    before = scores.select("report_day", "GEOID").limit(0).withColumn("previous_reports", F.lit(None).cast("long"))
    if last is not None:
        before = read_parquet(spark, paths["scores"]).join(changed_days, "report_day", "left_semi") \
            .groupBy("report_day", "GEOID").agg(F.max("hail_reports").alias("previous_reports"))
    # Saved before the days are replaced, as it reads what they were.
    save_table(before, os.path.join(base, "before"))
    write_partitions(scores.repartition("report_day"), paths["scores"], ["report_day"])
    write_partitions(covered.repartition("report_day"), paths["covered_reports"], ["report_day"])
    save_table(manifest.groupBy("report_day").count(), os.path.join(base, "done"))
    rescored = read_parquet(spark, paths["scores"]).join(F.broadcast(changed_days), "report_day", "left_semi")
    if last is None:
        return rescored.withColumn("previous_reports", F.lit(None).cast("long"))
    return rescored.join(read_parquet(spark, os.path.join(base, "before")), ["report_day", "GEOID"], "left")


def rescore_changed_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         last: str = "2026-06-15 15:00:00", now: str = "2026-06-16 15:00:00") -> DataFrame:
    """The days that files landed after ``last`` and up to ``now`` change, scored again.

    Without ``out_dir`` the days known at ``last`` are first scored in a fresh work folder.
    """
    if out_dir is None:
        out_dir = work_dir(spark, "nightly")
        rescore(spark, tables_dir, out_dir, last)
    return rescore(spark, tables_dir, out_dir, now) \
        .select("report_day", "GEOID", "STATEFP", "hail_reports", "hail_risk_score", "previous_reports")


def backfill_per_state_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save per-state scores and covered reports of every delivered day that isn't saved yet, and read all saved scores."""
    out_dir = out_dir or work_dir(spark, "backfill")
    rescore(spark, tables_dir, out_dir, "9999-12-31 00:00:00")
    return read_parquet(spark, os.path.join(out_dir, "scores")).select(
        "report_day", "GEOID", "STATEFP", "households_with_vehicles", "car_ownership_density", "per_capita_income",
        "median_income", "total_population", "population_density", "hail_reports", "hail_risk_score")
