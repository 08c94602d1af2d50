"""Round trips of the sinks and sources, including empty inputs and re-runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hailgrid.plans import outputs
from hailgrid.plans.deliveries import ingest_snapshots, read_archive
from hailgrid.sources.geojson import (
    point_geometry, polygon_geometry, read_feature_collections, write_feature_collections,
)
from hailgrid.sources.tables import HAIL_REPORTS, REPORT_FILES, read_table
from tests.conftest import tables_dir


def test_feature_collections_round_trip_with_empty_partition(spark):
    out = tempfile.mkdtemp(prefix="hailgrid-geojson-")
    polys = spark.createDataFrame(
        [("20", "20001000100", 1.5, [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]),
         ("20", "20001000200", float("inf"), None),
         ("19", "19001000100", None, [[[[2.0, 2.0], [3.0, 2.0], [3.0, 3.0], [2.0, 2.0]]]])],
        "STATEFP string, GEOID string, density double, geometry array<array<array<array<double>>>>")
    states = spark.createDataFrame([("19",), ("20",), ("31",)], "STATEFP string")
    write_feature_collections(polys, os.path.join(out, "tracts"), polygon_geometry(), ["GEOID", "density"],
                              "tracts", partition_col="STATEFP", partition_values=states, max_features=1)
    back = read_feature_collections(spark, os.path.join(out, "tracts"),
                                    properties=polys.select("GEOID", "density").schema)
    rows = sorted((r["STATEFP"], r["GEOID"], r["density"], r["geometry"] is not None) for r in back.collect())
    assert rows == [("19", "19001000100", None, True), ("20", "20001000100", 1.5, True),
                    ("20", "20001000200", None, False)]
    assert os.path.isdir(os.path.join(out, "tracts", "STATEFP=31"))
    text = spark.read.text(os.path.join(out, "tracts", "STATEFP=31")).collect()
    assert [r["value"].endswith('"features":[]}') for r in text] == [True]
    pts = spark.createDataFrame([(1.0, 2.0, "a")], "Lon double, Lat double, note string")
    write_feature_collections(pts, os.path.join(out, "points"), point_geometry(), ["note"], "points")
    p = read_feature_collections(spark, os.path.join(out, "points")).collect()
    assert (p[0]["lon"], p[0]["lat"], p[0]["properties"]["note"], p[0]["collection_name"]) == (1.0, 2.0, "a", "points")


def test_snapshot_ingest_is_idempotent_and_first_delivery_wins(spark):
    # Deliveries made up for the test: a day delivered twice, a header-only day, an undated file.
    files = spark.createDataFrame([
        (1, "KAAA", "2026-06-14.csv", dt.datetime(2026, 6, 15, 13), "filtered", None, "h"),
        (2, "KAAA", "2026-06-14.csv", dt.datetime(2026, 6, 20, 9), "filtered", None, "h"),
        (3, "KAAA", "2026-06-15.csv", dt.datetime(2026, 6, 16, 13), "filtered", None, "h"),
        (4, "KAAA", "today_filtered_hail (1).csv", dt.datetime(2026, 6, 16, 14), "filtered", None, "h"),
    ], REPORT_FILES)
    rows = spark.createDataFrame([
        (1, "1200", 100, "x", "c", "KS", 38.5, -97.5, None), (1, "1200", 100, "x", "c", "KS", 38.5, -97.5, None),
        (2, "1200", 100, "x", "c", "KS", 38.5, -97.5, None), (2, "1300", 150, "late", "c", "KS", 38.6, -97.5, "late"),
        (4, "1400", 100, "y", "c", "KS", 38.5, -97.5, None),
    ], HAIL_REPORTS)
    archive = tempfile.mkdtemp(prefix="hailgrid-archive-")
    for _ in range(2):
        paths = ingest_snapshots(files, rows, archive)
    got = sorted((r["report_day"].isoformat(), r["file_id"]) for r in read_archive(spark, archive).collect())
    assert got == [("2026-06-14", 1), ("2026-06-14", 1)]
    manifest = sorted((r["report_day"], r["file_id"], r["rows"], r["header_only"])
                      for r in spark.read.parquet(paths["manifest"]).collect())
    assert [(m[1], m[2], m[3]) for m in manifest] == [(1, 2, False), (3, 0, True)]
    quarantined = [r["file_name"] for r in spark.read.parquet(paths["quarantine"]).collect()]
    assert quarantined == ["today_filtered_hail (1).csv"]
    # A newer delivery of an archived day changes nothing.
    more = files.unionByName(spark.createDataFrame(
        [(5, "KAAA", "2026-06-14.csv", dt.datetime(2026, 7, 1), "filtered", None, "h")], REPORT_FILES))
    ingest_snapshots(more, rows, archive)
    assert read_archive(spark, archive).count() == 2


def test_load_or_compute_reuses_only_complete_outputs(spark, data_root):
    path = tables_dir(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="hailgrid-scores-")
    first = outputs.load_or_compute_scores(spark, path, out)
    n = first.count()
    base = outputs.day_dir(out, outputs.COMBINED, "2026-06-14")
    assert len(os.listdir(base)) == 1
    assert outputs.load_or_compute_scores(spark, path, out).count() == n
    assert len(os.listdir(base)) == 1
    # A partial save (covered reports without their success marker) is not reused.
    (version,) = os.listdir(base)
    os.remove(os.path.join(base, version, "covered_reports", "_SUCCESS"))
    assert outputs.load_or_compute_scores(spark, path, out).count() == n
    assert len(os.listdir(base)) == 2
    assert outputs.load_or_compute_scores(spark, path, out, refresh=True).count() == n
    assert len(os.listdir(base)) == 3


def test_reload_keeps_saved_scores_and_takes_current_income(spark, data_root):
    path = tables_dir(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="hailgrid-per-state-")
    outputs.run_per_state(spark, path, out)
    reloaded = outputs.reload_scored_with_income(spark, path, out, states=["20", "29"])
    base = outputs.day_dir(out, outputs.PER_STATE, "2026-06-14")
    (version,) = os.listdir(base)
    saved = spark.read.parquet(os.path.join(base, version, "scored_tracts"))
    saved = saved.where(F.col("STATEFP").cast("string").isin("20", "29")).toPandas()
    matches = read_table(spark, path, "income").groupBy("tract_geoid").count().toPandas() \
        .set_index("tract_geoid")["count"].to_dict()
    # Each saved row appears once per matching income row, or once when there is none.
    assert reloaded.count() == sum(max(1, matches.get(g, 0)) for g in saved["GEOID"])
    got = reloaded.toPandas()
    assert set(got["STATEFP"]) <= {"20", "29"}
    by_key = saved.drop_duplicates("GEOID").set_index("GEOID")["hail_risk_score"].to_dict()
    assert all((by_key[g] == v) or (by_key[g] != by_key[g] and v != v)
               for g, v in zip(got["GEOID"], got["hail_risk_score"]))


def test_jobs_read_first_deliveries_from_a_configured_archive(spark, data_root):
    from hailgrid.plans import scores, season
    from hailgrid.plans.context import ARCHIVE_SETTING
    from tests.conftest import assert_same_rows
    path = tables_dir(data_root, "sf0.001")
    archive = tempfile.mkdtemp(prefix="hailgrid-archive-jobs-")
    ingest_snapshots(read_table(spark, path, "report_files"), read_table(spark, path, "hail_reports"), archive)
    plain_rank = scores.rank_risky_tracts(spark, path).toPandas()
    plain_counts = season.daily_tract_report_counts(spark, path).toPandas()
    spark.conf.set(ARCHIVE_SETTING, archive)
    try:
        from_archive = scores.rank_risky_tracts(spark, path)
        plan = from_archive._jdf.queryExecution().executedPlan().toString()
        assert "report_day" in plan and "PartitionFilters" in plan
        assert_same_rows(from_archive.toPandas(), plain_rank, ordered=True)
        assert_same_rows(season.daily_tract_report_counts(spark, path).toPandas(), plain_counts)
    finally:
        spark.conf.unset(ARCHIVE_SETTING)


def test_archive_has_few_files_for_many_feeds_and_skips_failed_runs(spark, tmp_path):
    # Made up for the test: 60 feeds deliver the same two days.
    files = spark.range(120).selectExpr(
        "id AS file_id", "concat('K', id % 60) AS feed", "if(id < 60, '2026-06-14.csv', '2026-06-15.csv') AS file_name",
        "TIMESTAMP_NTZ '2026-06-16 13:00:00' AS landed_at", "'filtered' AS layout", "'' AS title_line", "'h' AS header_line")
    rows = files.selectExpr("file_id", "'1200' AS Time", "100 AS Size", "'x' AS Location", "'c' AS County", "'KS' AS State",
                            "38.5D AS Lat", "-97.5D AS Lon", "'' AS Comments")
    archive = str(tmp_path / "archive")
    paths = ingest_snapshots(files.where("file_id < 100"), rows, archive)
    assert len(list((tmp_path / "archive").rglob("part-*.parquet"))) < 20
    # A run that stopped before its manifest was complete.
    (run,) = os.listdir(paths["manifest"])
    os.remove(os.path.join(paths["manifest"], run, "_SUCCESS"))
    ingest_snapshots(files, rows, archive)
    assert read_archive(spark, archive).count() == read_archive(spark, archive).select("file_id").distinct().count() == 120
