"""A season archive of reports laid out by place, and what it tells about single sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.geometry import KM_PER_DEGREE

# Sixteenths of a degree: about the reach of one report.
CELL = 0.0625
ROWS_PER_FILE = 2_000_000


def place(lon: str = "Lon", lat: str = "Lat") -> Column:
    """Number of a position's grid cell on a curve that keeps near cells together (bits of both axes in turn)."""
    def spread(degrees: Column) -> Column:
        n = F.greatest(F.lit(0), F.least(F.lit(0xFFFF), F.floor(degrees / CELL))).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            n = n.bitwiseOR(F.shiftleft(n, shift)).bitwiseAND(F.lit(mask))
        return n
    return spread(F.col(lon) + 180).bitwiseOR(F.shiftleft(spread(F.col(lat) + 90), 1))


def save_by_place(reports: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write located reports so that each file, and each row group in it, covers a small area.

    A busy place spans several files, as ranges are also split by day and file.
    """
    order = ["place", "report_day", "file_id"]
    reports.withColumn("place", place()).repartitionByRange(*order).sortWithinPartitions(*order).drop("place") \
        .write.option("maxRecordsPerFile", rows_per_file).parquet(path)


def read_area(archive: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """Reports between the given degrees; files and row groups elsewhere are skipped by their statistics."""
    return archive.where(F.col("Lon").between(west, east) & F.col("Lat").between(south, north))


def site_history(sites: DataFrame, archive: DataFrame, km: float = 5.0) -> DataFrame:
    """Per site and report day with hail within ``km``: the reports, the nearest one and the largest hail.

    ``sites`` has ``lon, lat`` beside the columns that name a site.  Distance is planar, scaled at the report's
    latitude.  Only the area around the sites is read, and reports at one position are counted before they
    meet any site by grid cell.
    """
    up = km * 1.0001 / KM_PER_DEGREE
    # Reports up to that much nearer to the pole have shorter degrees of longitude.
    across = F.least(F.lit(360.0), up / F.greatest(F.cos(F.radians(F.least(F.abs("lat") + up, F.lit(90.0)))), F.lit(1e-9)))
    placed = sites.where("lon IS NOT NULL AND lat IS NOT NULL").withColumn("across", across)
    ends = placed.agg(F.min(F.col("lon") - F.col("across")), F.min("lat") - up, F.max(F.col("lon") + F.col("across")), F.max("lat") + up).first()
    size = F.when(F.col("Size") > 0, F.col("Size"))
    # Few reports share a day and position, so they are dealt out before they are counted: the tasks that read them keep none.
    spots = read_area(archive, *ends).select("report_day", F.col("Lon").alias("x"), F.col("Lat").alias("y"), size.alias("size")) \
        .withColumns({"cx": F.floor(F.col("x") / CELL), "cy": F.floor(F.col("y") / CELL)}).repartition("report_day", "cx", "cy") \
        .groupBy("report_day", "cx", "cy", "x", "y").agg(F.count("*").alias("n"), F.max("size").alias("size"))

    def touched(at: str, by: Column) -> Column:
        return F.explode(F.sequence(F.floor((F.col(at) - by) / CELL), F.floor((F.col(at) + by) / CELL)))
    around = placed.withColumn("cx", touched("lon", F.col("across"))).withColumn("cy", touched("lat", F.lit(up)))
    east = (F.col("lon") - F.col("x")) * KM_PER_DEGREE * F.cos(F.radians("y"))
    distance = F.sqrt(east * east + ((F.col("lat") - F.col("y")) * KM_PER_DEGREE) ** 2)
    names = [c for c in sites.columns if c not in ("lon", "lat")]
    return around.join(spots, ["cx", "cy"]).withColumn("km", distance).where(F.col("km") <= km).groupBy(*names, "report_day").agg(
        F.sum("n").alias("reports"), F.round(F.min("km"), 2).alias("nearest_km"), F.max("size").alias("max_size"))
