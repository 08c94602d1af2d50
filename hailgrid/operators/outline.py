"""The outline of many polygons together, also where neighbours have different corners, and its closed rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.geometry import bbox, ring_edges_sql
from hailgrid.operators.spatial import choose_cell_size, normalized_edges, split_edges
from hailgrid.session import work_dir

ENDS = ["x1", "y1", "x2", "y2"]


def directed_edges(polygons: DataFrame) -> DataFrame:
    """One row per edge of ``polygons`` (``scope, geometry``), from ``(x1, y1)`` to ``(x2, y2)`` with the land on its left.

    Shells may run either way round in the input, and so may holes.
    """
    edges = polygons.select("scope", F.explode("geometry").alias("part")).select("scope", F.posexplode("part").alias("n", "ring")) \
        .select("scope", "n", F.expr(ring_edges_sql("ring")).alias("edges")).where(F.size("edges") > 0)
    x, y = (F.col("edges")[0][c] for c in ("x1", "y1"))
    area = F.aggregate("edges", F.lit(0.0), lambda a, e: a + (e["x1"] - x) * (e["y2"] - y) - (e["x2"] - x) * (e["y1"] - y))
    e = edges.withColumn("kept", (area > 0) == (F.col("n") == 0)).select("scope", "kept", F.explode("edges").alias("e"))
    return e.select("scope", *[F.when(F.col("kept"), F.col(f"e.{a}")).otherwise(F.col(f"e.{b}")).alias(a)
                               for a, b in zip(ENDS, ("x2", "y2", "x1", "y1"))])


def union_outline(polygons: DataFrame) -> DataFrame:
    """Directed edges around the union of each scope's ``polygons`` (``scope, geometry``), which may touch but not overlap.

    An edge with polygons on both sides is none, whether or not they have the same corners there.  Edges
    end at every corner on them.
    """
    spark = polygons.sparkSession
    box = polygons.select(bbox("geometry").alias("b"))
    size = choose_cell_size(box.agg(F.percentile_approx(F.col("b.x1") - F.col("b.x0"), 0.5)).first()[0])
    edges = directed_edges(polygons)
    ahead = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))

    def single(df: DataFrame) -> DataFrame:
        return df.groupBy("scope", *ENDS).agg(F.count("*").alias("n"), F.first("ahead").alias("ahead")).where("n = 1").drop("n")

    folder = work_dir(spark, "outline")
    single(normalized_edges(edges.withColumn("ahead", ahead))).write.parquet(f"{folder}/single")
    pieces = single(split_edges(spark.read.parquet(f"{folder}/single"), size, ("scope",)))
    return pieces.select("scope", *[F.when(F.col("ahead"), F.col(a)).otherwise(F.col(b)).alias(a)
                                    for a, b in zip(ENDS, ("x2", "y2", "x1", "y1"))])


def closed_rings(outline: DataFrame) -> DataFrame:
    """The rings that directed edges (``scope, x1, y1, x2, y2``) form: ``scope, ring, position, x, y, is_hole``.

    Where several edges leave a corner, a ring takes the sharpest left turn.  Positions count from the ring's
    smallest corner by x, y and the next corner, and rings are numbered in the order of these.

    Each edge looks ahead along its ring for the smallest edge, twice as far in every round, so a ring of a million
    corners needs about twenty rounds, and no ring is ever gathered in one place.
    """
    spark = outline.sparkSession
    folder = work_dir(spark, "rings")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = saved(outline.withColumn("id", F.monotonically_increasing_id()), "edges")
    onward = edges.select("scope", F.col("id").alias("next"), F.col("x1").alias("x2"), F.col("y1").alias("y2"),
                          F.col("x2").alias("x3"), F.col("y2").alias("y3"))
    ax, ay, bx, by = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"), F.col("x3") - F.col("x2"), F.col("y3") - F.col("y2")
    turn = F.atan2(ax * by - ay * bx, ax * bx + ay * by)
    ahead = saved(edges.join(onward, ["scope", "x2", "y2"]).groupBy("id").agg(
        F.max_by("next", turn).alias("next"), F.first(F.struct(*ENDS)).alias("low")).withColumn("steps", F.lit(0).cast("long")), "0")
    reach, number = 1, 0
    while True:
        number += 1
        further = ahead.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("low").alias("other"), F.col("steps").alias("more"))
        lower = F.col("other") < F.col("low")
        ahead = saved(ahead.join(further, "next").select(
            "id", F.col("then").alias("next"), F.least("low", "other").alias("low"),
            F.when(lower, F.col("more") + reach).otherwise(F.col("steps")).alias("steps"), lower.alias("changed")), str(number))
        reach *= 2
        # Once no look twice as far finds a smaller edge, every edge sees its ring's smallest one.
        if not ahead.agg(F.max("changed")).first()[0]:
            break
    corners = edges.join(ahead.select("id", "low", "steps"), "id")
    x, y = F.col("low.x1"), F.col("low.y1")
    area = F.sum((F.col("x1") - x) * (F.col("y2") - y) - (F.col("x2") - x) * (F.col("y1") - y))
    rings = corners.groupBy("scope", "low").agg(F.count("*").alias("length"), (area < 0).alias("is_hole")) \
        .withColumn("ring", F.row_number().over(Window.partitionBy("scope").orderBy("low")).cast("long"))
    position = F.when(F.col("steps") == 0, F.lit(1)).otherwise(F.col("length") - F.col("steps") + 1).cast("long")
    return corners.join(rings, ["scope", "low"]).select(
        "scope", "ring", position.alias("position"), F.col("x1").alias("x"), F.col("y1").alias("y"), "is_hole")
