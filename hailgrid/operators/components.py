"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every node in ``links`` (long columns ``a, b``); a component is its smallest id.

    Every node points to a node with a smaller or the same id.  In each round it takes the smallest pointer
    among its neighbours' and its own, hands it to the node that it pointed to before, and skips ahead to
    where that node points.  Chains shrink to a fraction in each round, so long ones need few.  Rounds are
    written below ``spark.checkpoint.dir``, and no component is ever gathered in one place.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    nodes = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("up")), "0")
    total, number = None, 0
    # Pointers only ever fall, so their sum tells whether any has changed.
    while (now := nodes.agg(F.sum(F.col("up").cast("decimal(38,0)")).alias("s")).first().s) != total:
        total, number = now, number + 1
        ahead = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"))
        nodes = nodes.join(ahead, "up")
        around = both.join(nodes.select(F.col("id").alias("b"), "next"), "b").groupBy(F.col("a").alias("id")).agg(F.min("next").alias("near"))
        nodes = nodes.join(around, "id")
        nodes = saved(nodes.select(F.inline(F.array(F.struct("id", F.least("next", "near").alias("up")),
                                                    F.struct(F.col("up").alias("id"), F.col("near").alias("up")))))
                      .groupBy("id").agg(F.min("up").alias("up")), str(number))
    return nodes.withColumnRenamed("up", "component")
