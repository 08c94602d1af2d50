"""Clusters of neighbouring tracts with more hail risk than chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.geometry import vertices
from hailgrid.operators.scoring import count_reports_within
from hailgrid.operators.tracts import ownership_households
from hailgrid.plans.context import HailContext
from hailgrid.plans.sql_fragments import check_sql
from hailgrid.session import work_dir


def neighbour_pairs(tracts: DataFrame) -> DataFrame:
    """``GEOID, other`` for every two tracts with a vertex in common, and for each tract with itself.

    Only a handful of tracts meet at a vertex, so the join on vertices stays in proportion to their number.
    """
    corners = tracts.select("GEOID", F.explode(F.array_distinct(vertices("geometry"))).alias("v"))
    others = corners.withColumnRenamed("GEOID", "other")
    return corners.join(others, "v").select("GEOID", "other").union(tracts.select("GEOID", "GEOID")).distinct()


def hot_spots(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """Getis-Ord statistic of each tract: ``GEOID, neighbours, z_score`` from ``values`` (``GEOID, x``) and neighbour pairs.

    It compares the sum over a tract's surroundings with what tracts drawn at random would give; null where
    all values are equal or all tracts are neighbours.
    """
    sums = pairs.join(values.withColumnRenamed("GEOID", "other"), "other").groupBy("GEOID").agg(F.count("*").alias("k"), F.sum("x").alias("t"))
    whole = values.agg(F.count("*").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread")).first()
    n, k = F.lit(float(whole.n)), F.col("k")
    expected = F.lit(whole.spread) * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    return sums.select("GEOID", k.alias("neighbours"), F.try_divide(F.col("t") - k * F.lit(whole.mean), expected).alias("z_score"))


def risk_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tract's season risk (reports times vehicle-owning households per km²) and how unusual its surroundings are."""
    ctx = HailContext(spark, tables_dir)
    tracts = ctx.kept.where("geometry IS NOT NULL AND ALAND != 0").select("GEOID", "STATEFP", "ALAND", "geometry")
    reports = count_reports_within(ctx.index, ctx.first_reports(), keys=("report_day",)).groupBy("GEOID").agg(F.sum("reports").alias("reports"))
    households = ownership_households(ctx.t.ownership).groupBy(F.col("tract_geoid").alias("GEOID")).agg(F.sum("households_with_vehicles").alias("hh"))
    folder = work_dir(spark, "hot-spots")
    risk = F.coalesce("reports", F.lit(0)) * F.coalesce("hh", F.lit(0)) / (F.col("ALAND") / 1e6)
    tracts.drop("geometry").join(reports, "GEOID", "left").join(households, "GEOID", "left").select("GEOID", "STATEFP", risk.alias("x")).write.parquet(f"{folder}/risk")
    values = spark.read.parquet(f"{folder}/risk")
    return values.join(hot_spots(values.select("GEOID", "x"), neighbour_pairs(tracts)), "GEOID") \
        .select("GEOID", "STATEFP", F.col("x").alias("season_risk"), "neighbours", "z_score")


# Check SQL (DuckDB dialect).
RISK_HOT_SPOTS_SQL = check_sql(""", risk AS (
  SELECT k.GEOID, k.STATEFP, coalesce(l.n, 0) * coalesce(h.hh, 0) / (k.ALAND / 1e6) AS x
  FROM kept k LEFT JOIN (SELECT GEOID, count(*) AS n FROM located GROUP BY 1) l ON l.GEOID = k.GEOID
  LEFT JOIN (SELECT tract_geoid, sum(hh) AS hh FROM own GROUP BY 1) h ON h.tract_geoid = k.GEOID WHERE k.geometry IS NOT NULL AND k.ALAND <> 0),
corners AS (SELECT DISTINCT GEOID, unnest(flatten(flatten(geometry))) AS v FROM kept WHERE geometry IS NOT NULL AND ALAND <> 0),
pairs AS (SELECT a.GEOID, b.GEOID AS other FROM corners a JOIN corners b ON a.v = b.v UNION SELECT GEOID, GEOID FROM risk),
sums AS (
  SELECT p.GEOID, count(*) AS k, sum(r.x) AS t FROM pairs p JOIN risk r ON r.GEOID = p.other GROUP BY 1)
SELECT r.GEOID, r.STATEFP, r.x AS season_risk, k AS neighbours,
       CASE WHEN s > 0 AND k < n THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1.0))) END AS z_score
FROM risk r JOIN sums USING (GEOID) CROSS JOIN (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM risk)""", parts=("scores",))
