"""A nightly run equals a full one over the same files and leaves other days alone."""

import os
import tempfile

from pyspark.sql import functions as F

from hailgrid.plans import outputs
from hailgrid.plans.rescoring import rescore, rescore_changed_days
from hailgrid.sources.sinks import read_parquet
from tests.conftest import assert_same_rows


def files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def known_by(spark, folder, time):
    """The same tables, as they were at ``time``."""
    out = tempfile.mkdtemp(prefix="hailgrid-known-")
    for name in ("regions", "tracts", "ownership", "income", "hail_reports"):
        os.symlink(f"{folder}/{name}.parquet", f"{out}/{name}.parquet")
    files = spark.read.parquet(f"{folder}/report_files.parquet")
    # Made up for the test: the second delivery of a busy day comes from another feed, a day after the first.
    second = (F.col("file_name") == "2026-06-14.csv") & (F.col("landed_at") > F.lit("2026-06-20").cast(files.schema["landed_at"].dataType))
    files = files.withColumns({"feed": F.when(second, "KBBB").otherwise(F.col("feed")), "landed_at": F.when(
        second, F.lit("2026-06-16 10:00:00").cast(files.schema["landed_at"].dataType)).otherwise(F.col("landed_at"))})
    files.where(F.col("landed_at") <= F.lit(time).cast(files.schema["landed_at"].dataType)).write.parquet(f"{out}/report_files.parquet")
    return out


def test_nightly_run_equals_a_full_one(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = known_by(spark, source, "2027-01-01")
    last, now = "2026-06-15 15:00:00", "2026-06-16 15:00:00"
    out = tempfile.mkdtemp(prefix="hailgrid-nightly-")
    rescore(spark, folder, out, last)
    before = files_below(f"{out}/scores")
    changed = rescore_changed_days(spark, folder, out, last, now).toPandas()
    days = set(map(str, changed.report_day.unique()))
    after = files_below(f"{out}/scores")
    # The scores stand in the day folders only, not a second time beside a run's manifest.
    assert all("hail_risk_score" not in spark.read.parquet(f).columns for f in files_below(f"{out}/runs"))
    assert 0 < len(days) < 5 and {f.split("report_day=")[1][:10] for f in before ^ after} == days

    want = outputs.backfill_per_state_saved(spark, known_by(spark, source, now)).toPandas()
    assert_same_rows(read_parquet(spark, f"{out}/scores").select(*want.columns).toPandas(), want)
    old = outputs.backfill_per_state_saved(spark, known_by(spark, source, last)).toPandas().set_index(["report_day", "GEOID"]).hail_reports.to_dict()
    assert all(old.get((r.report_day, r.GEOID)) == (None if r.previous_reports != r.previous_reports else r.previous_reports) for r in changed.itertuples())
    assert changed.hail_reports.sum() > changed.previous_reports.sum() > 0
    assert rescore(spark, folder, out, now).count() == 0 and files_below(f"{out}/scores") == after
    covered = read_parquet(spark, f"{out}/covered_reports").where("report_day = '2026-06-14'").count()
    assert covered == outputs.reload_covered_reports(spark, known_by(spark, source, now), day="2026-06-14").count() > 0
