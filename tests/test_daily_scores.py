"""Scores of many days at once."""

import datetime as dt

from pyspark.sql import functions as F

from hailgrid.operators.scoring import score_each_day


def test_rows_are_dealt_to_all_tasks_before_they_are_repeated(spark):
    """A few tracts fill one small partition, but not with a row for each day of a season."""
    days = [dt.date(2026, 3, 1) + dt.timedelta(d) for d in range(200)]
    tracts = spark.range(400).select(F.col("id").cast("string").alias("GEOID"), F.lit(2.0).alias("car_ownership_density"), F.lit(3).cast("long").alias("_rows"))
    counts = spark.createDataFrame([("7", "20", days[0], 5), ("7", "20", days[9], 1), ("8", "20", days[9], 2)],
                                   "GEOID string, STATEFP string, report_day date, reports long")
    scored = score_each_day(tracts, counts, F.array(*[F.lit(d) for d in days]))
    hit = {(r.GEOID, r.report_day): (r.hail_reports, r.hail_risk_score) for r in scored.where("hail_reports > 0").collect()}
    assert hit == {("7", days[0]): (15, 30.0), ("7", days[9]): (3, 6.0), ("8", days[9]): (6, 12.0)}
    sizes = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 * 200 and len(sizes) > 1 and max(sizes) < 400 * 200 / 2
