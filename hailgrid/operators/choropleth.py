"""Equal-width choropleth classes computed on the cluster.

The range of each group is one small aggregate (one row per group) broadcast
back to the rows, so classing never gathers a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.columns import is_finite

CLASSES = 6


def classify_equal_width(df: DataFrame, value: str, palette: list[str], group: str | None = None,
                         null_color: str | None = None) -> DataFrame:
    """Add ``class``, ``lower``, ``upper`` and ``color`` for six equal-width classes of ``value``.

    The range is the min and max of the finite values of each group,
    widened by 0.5 on both sides when they are equal.  Edges are
    ``lo + k * (hi - lo) / 6`` with the last edge equal to ``hi``; a value's
    class is 1 plus the number of inner edges at or below it, so classes are
    left-closed and the maximum falls in the last class.  Missing or
    infinite values get no class; ``null_color`` colours missing values.
    """
    if group is None:
        df = df.withColumn("_all", F.lit(1))
    keys = [group or "_all"]
    finite = is_finite(value)
    ranges = df.where(finite).groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    ranges = ranges.select(*keys,
                           F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                           F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    # One row per group (states at most): broadcasting it keeps the rows where they are.
    j = df.join(F.broadcast(ranges), keys, "left")
    step = (F.col("_hi") - F.col("_lo")) / CLASSES
    edges = [F.col("_lo")] + [F.col("_lo") + step * k for k in range(1, CLASSES)] + [F.col("_hi")]
    cls = F.lit(1)
    for k in range(1, CLASSES):
        cls = cls + F.when(F.col(value) >= edges[k], 1).otherwise(0)
    ok = finite & F.col("_lo").isNotNull()
    klass = F.when(ok, cls).cast("int")
    edge_arr = F.array(*edges)
    pal = F.array(*[F.lit(c) for c in palette])
    color = F.when(ok, F.element_at(pal, klass))
    if null_color is not None:
        color = F.when(F.col(value).isNull(), F.lit(null_color)).otherwise(color)
    return j.withColumn("class", klass) \
        .withColumn("lower", F.when(ok, F.element_at(edge_arr, klass))) \
        .withColumn("upper", F.when(ok, F.element_at(edge_arr, klass + 1))) \
        .withColumn("color", color) \
        .drop("_lo", "_hi", "_all")
