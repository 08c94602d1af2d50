"""Map-ready tables: state picker, choropleth classes, centres, markers, clusters and layers.

These jobs prepare the data a map view draws; the drawing itself stays in
the browser.  Every table is computed on the cluster from the scores, with
nothing gathered on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.functions.colors import (
    BUGN_6, LAYER_COLORS, LAYERS, MISSING_WHITE, YLORRD_6, tooltip_text,
)
from hailgrid.functions.geometry import centroid
from hailgrid.operators.choropleth import classify_equal_width
from hailgrid.operators.scoring import variant_rows
from hailgrid.plans.context import DEFAULT_DAY, HailContext
from hailgrid.plans.coverage import covered_reports_combined
from hailgrid.plans.scores import (
    score_tracts_combined, score_tracts_finite, score_tracts_per_state,
)
from hailgrid.plans.sql_fragments import check_sql, combined_coverage_ctes

CLASS_COLUMNS = ["GEOID", "value", "class", "lower", "upper", "color"]
WEB_MERCATOR_MAX_LAT = 85.0511287798
TILE_SIZE = 256
CLUSTER_PIXELS = 80


def combined_rows(ctx: HailContext, keep_geometry: bool = False) -> DataFrame:
    """The combined variant's tract rows, which are the same on every day, for maps that show no reports."""
    return variant_rows(ctx.t.tracts, ctx.t.regions, ctx.t.ownership, None, "combined", keep_geometry)


def state_options(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Names of the catalogue states present in the combined scores, in state-code order."""
    ctx = HailContext(spark, tables_dir)
    present = combined_rows(ctx).select("STATEFP").distinct()
    names = ctx.t.regions.select(F.col("statefp").alias("STATEFP"), "state_name")
    return present.join(names, "STATEFP").select(F.col("STATEFP").alias("statefp"), "state_name") \
        .orderBy("statefp")


def density_choropleth_classes(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                               state: str = "20") -> DataFrame:
    """Six equal-width vehicle-density classes for one state's combined-variant tracts."""
    s = combined_rows(HailContext(spark, tables_dir)).where(F.col("STATEFP") == state) \
        .select("GEOID", "STATEFP", F.col("car_ownership_density").alias("value"))
    return classify_equal_width(s, "value", BUGN_6, group="STATEFP").select(*CLASS_COLUMNS)


def positive_risk_choropleth_classes(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                                     state: str = "20") -> DataFrame:
    """Six equal-width risk classes for one state's combined-variant tracts with positive risk."""
    s = score_tracts_combined(spark, tables_dir, day) \
        .where((F.col("STATEFP") == state) & (F.col("hail_risk_score") > 0)) \
        .select("GEOID", "STATEFP", F.col("hail_risk_score").alias("value"))
    return classify_equal_width(s, "value", YLORRD_6, group="STATEFP").select(*CLASS_COLUMNS)


def all_risk_choropleth_classes(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Six equal-width risk classes over every finite-variant tract; missing risk drawn white."""
    s = score_tracts_finite(spark, tables_dir, day).select("GEOID", F.col("hail_risk_score").alias("value"))
    return classify_equal_width(s, "value", YLORRD_6, group=None, null_color=MISSING_WHITE) \
        .select(*CLASS_COLUMNS)


def state_map_center(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per state, the plain mean of the area-weighted centroids of its combined-variant rows."""
    s = combined_rows(HailContext(spark, tables_dir), keep_geometry=True)
    c = s.select("STATEFP", centroid("geometry").alias("c")).where(F.col("c").isNotNull())
    return c.groupBy("STATEFP").agg(F.avg("c.x").alias("center_lon"), F.avg("c.y").alias("center_lat"))


def markers(reports: DataFrame) -> DataFrame:
    """Marker rows: position and popup text (``No comment`` for a missing comment)."""
    return reports.select(F.col("Lat").alias("lat"), F.col("Lon").alias("lon"),
                          F.coalesce(F.col("Comments"), F.lit("No comment")).alias("popup"))


def build_report_markers(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                         state: str = "20") -> DataFrame:
    """Markers for every covered report of the day.

    Covered reports carry no state, so ``state`` selects nothing here;
    :func:`state_report_markers` gives a real per-state filter.
    """
    return markers(covered_reports_combined(spark, tables_dir, day))


def state_report_markers(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                         state: str = "20") -> DataFrame:
    """Markers of the day's reports strictly inside one state's kept tracts."""
    ctx = HailContext(spark, tables_dir)
    located = ctx.index.locate(ctx.first_reports(day), rows=True).where(F.col("STATEFP") == state)
    return located.select("GEOID", F.col("Lat").alias("lat"), F.col("Lon").alias("lon"),
                          F.coalesce(F.col("Comments"), F.lit("No comment")).alias("popup"))


def pixel_cells(reports: DataFrame, zoom: int) -> DataFrame:
    """Web Mercator pixel cell (``CLUSTER_PIXELS`` wide) of each report at ``zoom``."""
    scale = TILE_SIZE * (2 ** zoom)
    lat = F.least(F.greatest(F.col("Lat"), F.lit(-WEB_MERCATOR_MAX_LAT)), F.lit(WEB_MERCATOR_MAX_LAT))
    phi = F.radians(lat)
    px = (F.col("Lon") + 180.0) / 360.0 * scale
    py = (1.0 - F.log(F.tan(phi) + F.sec(phi)) / math.pi) / 2.0 * scale
    return reports.withColumn("cell_x", F.floor(px / CLUSTER_PIXELS)) \
                  .withColumn("cell_y", F.floor(py / CLUSTER_PIXELS))


def cluster_report_markers(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                           zoom: int = 6) -> DataFrame:
    """Covered reports grouped into map-pixel cells: count and mean position per cell."""
    r = pixel_cells(covered_reports_combined(spark, tables_dir, day), zoom)
    return r.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("Lon").alias("mean_lon"), F.avg("Lat").alias("mean_lat")) \
        .select(F.lit(zoom).cast("int").alias("zoom"), "cell_x", "cell_y", "reports", "mean_lon", "mean_lat")


def build_tract_layer(spark: SparkSession, tables_dir: str, state: str = "29",
                      layer: str = "Vehicle Ownership Density", day: str = DEFAULT_DAY) -> DataFrame:
    """Fill colour and tooltip per tract of one state for one map layer (missing metric = 0)."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {list(LAYERS)}")
    s = score_tracts_per_state(spark, tables_dir, day).where(F.col("STATEFP") == state)
    x = F.coalesce(F.col(LAYERS[layer]).cast("double"), F.lit(0.0))
    return s.select("GEOID", LAYER_COLORS[layer](x).alias("fill_color"), tooltip_text(layer, x).alias("tooltip_text"))


def tract_layer_values(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every per-state tract row in long form: one row per map layer with its value (missing = 0)."""
    s = score_tracts_per_state(spark, tables_dir, day)
    pairs = ", ".join(f"'{label}', CAST(coalesce(`{col}`, 0) AS DOUBLE)" for label, col in LAYERS.items())
    return s.selectExpr("STATEFP", "GEOID", f"stack({len(LAYERS)}, {pairs}) AS (layer, value)")


def tract_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One area-weighted centroid per kept tract with non-null, non-zero-area geometry."""
    ctx = HailContext(spark, tables_dir)
    c = ctx.kept.select("STATEFP", "GEOID", "srid", centroid("geometry").alias("c")).where(F.col("c").isNotNull())
    return c.select("STATEFP", "GEOID", F.col("c.x").alias("centroid_lon"), F.col("c.y").alias("centroid_lat"),
                    F.lit(4269).alias("srid"))


# Check SQL of the jobs above, used by the test suite (DuckDB dialect).
STATE_OPTIONS_SQL = check_sql("""
SELECT DISTINCT c.STATEFP AS statefp, g.state_name FROM combined_scores c JOIN regions g ON g.statefp = c.STATEFP
ORDER BY statefp""", DEFAULT_DAY, ("scores",))

STATE_REPORT_MARKERS_SQL = check_sql("""
SELECT GEOID, Lat AS lat, Lon AS lon, coalesce(Comments, 'No comment') AS popup FROM located
WHERE STATEFP = '20'""", DEFAULT_DAY)


def _class_sql(source: str, value: str, palette: list[str], null_white: bool) -> str:
    pal = ", ".join(f"'{c}'" for c in palette)
    null_color = f"'{MISSING_WHITE}'" if null_white else "NULL"
    return f"""
, src AS ({source}),
rng AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM src WHERE isfinite(v)),
e AS (SELECT lo, hi, [lo, lo + 1 * ((hi - lo) / 6), lo + 2 * ((hi - lo) / 6), lo + 3 * ((hi - lo) / 6),
                     lo + 4 * ((hi - lo) / 6), lo + 5 * ((hi - lo) / 6), hi] AS edges FROM rng),
c AS (
  SELECT s.GEOID, s.v AS value,
         CASE WHEN isfinite(s.v) THEN CAST(1 + (s.v >= edges[2])::INT + (s.v >= edges[3])::INT
              + (s.v >= edges[4])::INT + (s.v >= edges[5])::INT + (s.v >= edges[6])::INT AS INTEGER) END AS class,
         edges
  FROM src s, e)
SELECT GEOID, value, class, edges[class] AS lower, edges[class + 1] AS upper,
       CASE WHEN value IS NULL THEN {null_color} ELSE [{pal}][class] END AS color FROM c"""


DENSITY_CHOROPLETH_CLASSES_SQL = check_sql(_class_sql(
    "SELECT GEOID, car_ownership_density AS v FROM combined_scores WHERE STATEFP = '20'",
    "v", BUGN_6, False), DEFAULT_DAY, ("scores",))

POSITIVE_RISK_CHOROPLETH_CLASSES_SQL = check_sql(_class_sql(
    "SELECT GEOID, hail_risk_score AS v FROM combined_scores WHERE STATEFP = '20' AND hail_risk_score > 0",
    "v", YLORRD_6, False), DEFAULT_DAY, ("scores",))

ALL_RISK_CHOROPLETH_CLASSES_SQL = check_sql(_class_sql(
    "SELECT GEOID, hail_risk_score AS v FROM finite_scores", "v", YLORRD_6, True), DEFAULT_DAY, ("scores",))

TRACT_LAYER_VALUES_SQL = check_sql("""
SELECT STATEFP, GEOID, 'Vehicle Ownership Density' AS layer, CAST(coalesce(car_ownership_density, 0) AS DOUBLE) AS value
FROM per_state_scores
UNION ALL SELECT STATEFP, GEOID, 'Population Density', CAST(coalesce(population_density, 0) AS DOUBLE) FROM per_state_scores
UNION ALL SELECT STATEFP, GEOID, 'Median Income', CAST(coalesce(median_income, 0) AS DOUBLE) FROM per_state_scores
UNION ALL SELECT STATEFP, GEOID, 'Per Capita Income', CAST(coalesce(per_capita_income, 0) AS DOUBLE) FROM per_state_scores""",
                                       DEFAULT_DAY, ("per_state",))

BUILD_REPORT_MARKERS_SQL = check_sql(f"""
, {combined_coverage_ctes()}
SELECT r.Lat AS lat, r.Lon AS lon, coalesce(r.Comments, 'No comment') AS popup
FROM reports r JOIN c_covered_points c ON c.Lon = r.Lon AND c.Lat = r.Lat""", DEFAULT_DAY, ("outline", "scores"))

BUILD_TRACT_LAYER_SQL = check_sql("""
SELECT GEOID,
       CASE WHEN x < 100
            THEN [255, CAST(greatest(0, least(255, 255 - trunc(least(greatest(2 * x, -1e9), 1e9)))) AS INTEGER), 0, 100]
            ELSE [255, 0, 0, 150] END AS fill_color,
       'Vehicle Ownership Density: ' || CASE WHEN x = CAST('inf' AS DOUBLE) THEN 'inf' ELSE format('{:,.2f}', x) END
         AS tooltip_text
FROM (SELECT GEOID, coalesce(car_ownership_density, 0) AS x FROM per_state_scores WHERE STATEFP = '29')""",
                                  DEFAULT_DAY, ("per_state",))

CLUSTER_REPORT_MARKERS_SQL = check_sql(f"""
, {combined_coverage_ctes()},
cov AS (SELECT r.Lon, r.Lat FROM reports r JOIN c_covered_points c ON c.Lon = r.Lon AND c.Lat = r.Lat),
pix AS (
  SELECT Lon, Lat, (Lon + 180) / 360 * 256 * 64 AS px,
         (1 - ln(tan(radians(greatest(-85.0511287798, least(85.0511287798, Lat))))
                 + 1 / cos(radians(greatest(-85.0511287798, least(85.0511287798, Lat))))) / pi()) / 2 * 256 * 64
           AS py
  FROM cov)
SELECT CAST(6 AS INTEGER) AS zoom, CAST(floor(px / 80) AS BIGINT) AS cell_x, CAST(floor(py / 80) AS BIGINT) AS cell_y,
       count(*) AS reports, avg(Lon) AS mean_lon, avg(Lat) AS mean_lat
FROM pix GROUP BY 1, 2, 3""", DEFAULT_DAY, ("outline", "scores"))

STATE_MAP_CENTER_SQL = check_sql("""
SELECT c.STATEFP, avg(t.cx) AS center_lon, avg(t.cy) AS center_lat
FROM combined c JOIN centroids t ON t.GEOID = c.GEOID GROUP BY c.STATEFP""", DEFAULT_DAY, ("scores", "centroids"))

WRITE_CENTROID_LAYERS_SQL = check_sql("""
SELECT STATEFP, GEOID, cx AS centroid_lon, cy AS centroid_lat, 4269 AS srid FROM centroids""", None, ("centroids",))
