"""Storms beyond single points: events of connected reports, and the tracts around a report."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailgrid.functions.columns import report_minute
from hailgrid.operators.components import connected_components
from hailgrid.operators.tracts import ownership_households
from hailgrid.plans.context import HailContext
from hailgrid.session import work_dir

# Reports belong together when they are at most this many hundredths of a degree and minutes apart.
REACH = 10
MINUTES = 30
COLUMN = ["report_day", "bx", "by"]


def hail_chains(ctx: HailContext) -> DataFrame:
    """One row for each chain: reports of one day and column whose times follow each other within half an hour.

    A column is as large as the reach of a report, so a chain always belongs to one event.  ``places`` are its
    different positions, ``points`` what links it with others: position in the column, first and last minute.
    Reports at one position within half an hour count as one point, so a busy column has a bounded number of them.
    """
    r = ctx.first_reports().withColumn("minute", report_minute("Time")).where("minute IS NOT NULL") \
        .where((F.abs("Lon") < float("inf")) & (F.abs("Lat") < float("inf")))
    x, y = (F.round(F.col(c) * 100).cast("long") for c in ("Lon", "Lat"))
    r = r.select("report_day", F.floor(x / (REACH + 1)).alias("bx"), F.floor(y / (REACH + 1)).alias("by"), "Lon", "Lat", "minute",
                 F.when(F.col("Size") > 0, F.col("Size")).alias("size"))
    # All that follows stays within a column, so reports are shuffled once.
    spots = r.repartition(*COLUMN).groupBy(*COLUMN, "Lon", "Lat", F.floor(F.col("minute") / (MINUTES + 1)).alias("bt")).agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.count("*").alias("n"), F.max("size").alias("size"))
    by_time = Window.partitionBy(*COLUMN).orderBy("first", "last", "Lon", "Lat")
    until = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    spots = spots.withColumn("starts", until.isNull() | (F.col("first") - until > MINUTES)) \
        .withColumn("chain", F.sum(F.col("starts").cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    px, py = x - F.col("bx") * (REACH + 1), y - F.col("by") * (REACH + 1)
    return spots.groupBy(*COLUMN, "chain").agg(
        F.min("first").alias("first_minute"), F.max("last").alias("last_minute"),
        *[f(c).alias(f"{name}_{c.lower()}") for c in ("Lat", "Lon") for name, f in (("min", F.min), ("max", F.max))],
        F.sum("n").alias("reports"), F.max("size").alias("max_size"),
        F.collect_set(F.struct("Lon", "Lat")).alias("places"), F.collect_set(_packed(px, py, F.col("first"), F.col("last"))).alias("points")) \
        .withColumn("chain", F.monotonically_increasing_id())


def _packed(x: Column, y: Column, first: Column, last: Column) -> Column:
    """A point of a chain as one number, since every chain is sent to its neighbours."""
    return F.shiftleft(F.shiftleft(F.shiftleft(x, 4) + y, 11) + first, 5).cast("int") + (last - first)


def _unpacked(code: Column) -> dict[str, Column]:
    first = F.shiftright(code, 5).bitwiseAND(2047)
    return {"x": F.shiftright(code, 20), "y": F.shiftright(code, 16).bitwiseAND(15), "first": first, "last": first + code.bitwiseAND(31)}


def linked_chains(chains: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of chains in neighbouring columns that hold reports within reach of each other."""
    def near(p: Column, code: Column) -> Column:
        # Times come first, as they tell most points apart.
        q = _unpacked(code)
        return (q["first"] - p["last"] <= MINUTES) & (p["first"] - q["last"] <= MINUTES) \
            & (F.abs(p["x"] - q["x"] - F.col("dx") * (REACH + 1)) <= REACH) & (F.abs(p["y"] - q["y"] - F.col("dy") * (REACH + 1)) <= REACH)

    # Half of the 8 columns around a column; the others meet it from their side.
    ahead = [step for step in product((-1, 0, 1), repeat=2) if step > (0, 0)]
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ahead])
    reached = chains.select("report_day", "bx", "by", F.col("chain").alias("a"), F.col("first_minute").alias("first"), F.col("last_minute").alias("last"),
                            F.col("points").alias("mine"), F.inline(steps)) \
        .withColumns({"bx": F.col("bx") + F.col("dx"), "by": F.col("by") + F.col("dy")})
    others = chains.select(*COLUMN, F.col("chain").alias("b"), "first_minute", "last_minute", "points")
    pairs = reached.join(others, COLUMN).where((F.col("first_minute") - F.col("last") <= MINUTES) & (F.col("first") - F.col("last_minute") <= MINUTES))
    # The list of one element keeps a point unpacked while those of the other chain pass by, until one is near.
    linked = F.exists("mine", lambda code: F.exists(
        F.array(F.struct(*[v.alias(n) for n, v in _unpacked(code).items()])), lambda p: F.exists("points", lambda q: near(p, q))))
    return pairs.where(linked).select("a", "b")


def storm_event_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each storm event, with the tracts and vehicle-owning households that it hit.

    Reports of a day are linked when their positions differ by at most a tenth of a degree each way and
    their times by at most half an hour; an event is all reports that links connect.  Reports without a
    readable time are left out.  ``first_minute`` and ``last_minute`` count from 12:00 UTC, when a report day starts.

    Reports shrink to chains before any of them are compared, so a storm with a third of all reports costs
    no more than the area and time that it covers.
    """
    ctx = HailContext(spark, tables_dir)
    folder = work_dir(spark, "storms")
    hail_chains(ctx).write.parquet(f"{folder}/chains")
    chains = spark.read.parquet(f"{folder}/chains")
    events = connected_components(linked_chains(chains)).withColumnRenamed("id", "chain")
    chains = chains.join(events, "chain", "left").withColumn("event", F.coalesce("component", "chain"))
    households = ownership_households(ctx.t.ownership).groupBy(F.col("tract_geoid").alias("GEOID")).agg(F.sum("households_with_vehicles").alias("h"))
    places = ctx.index.classify(chains.select("event", F.inline("places"))).select("event", F.col("_loc.g").alias("GEOID"))
    # A filter on the tract would be moved below the aggregate and plan the containment test twice.
    hit = places.groupBy("event", "GEOID").agg(F.count("GEOID").alias("inside")).where("inside > 0").join(households, "GEOID", "left") \
        .groupBy("event").agg(F.count("*").alias("tracts_hit"), F.sum("h").alias("households_exposed"))
    totals = chains.groupBy("report_day", "event").agg(
        F.min("first_minute").alias("first_minute"), F.max("last_minute").alias("last_minute"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"), F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
        F.sum("reports").alias("reports"), F.max("max_size").alias("max_size"))
    return totals.join(hit, "event", "left").fillna(0, ["tracts_hit", "households_exposed"]).select(
        "report_day", F.col("first_minute").cast("int"), F.col("last_minute").cast("int"), "min_lat", "max_lat", "min_lon", "max_lon",
        "reports", "max_size", "tracts_hit", F.col("households_exposed").cast("long"))


def tracts_near_hail(spark: SparkSession, tables_dir: str, km: float = 2.0) -> DataFrame:
    """Per report day, the kept tracts with hail inside or within ``km``, as a swath is wider than its reports.

    ``reports_near`` counts report rows within the distance, ``reports_inside`` those strictly inside the tract.
    Reports at one position are counted before any distance is taken.
    """
    ctx = HailContext(spark, tables_dir)
    size = F.when(F.col("Size") > 0, F.col("Size"))
    positions = ctx.first_reports().groupBy("report_day", "Lon", "Lat").agg(F.count("*").alias("n"), F.max(size).alias("size"))
    return ctx.index.near(positions, km).groupBy("report_day", "GEOID", "STATEFP").agg(
        F.sum("n").alias("reports_near"), F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("reports_inside"),
        F.round(F.min("km"), 2).alias("nearest_km"), F.max("size").alias("max_size"))
