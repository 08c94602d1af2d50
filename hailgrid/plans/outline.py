"""The outline of the tract coverage as rings that can be drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.operators.outline import closed_rings, union_outline
from hailgrid.operators.tracts import kept_tracts


def coverage_rings(tracts: DataFrame, regions: DataFrame) -> DataFrame:
    """Closed rings around the kept tracts, all together (scope ``all``) and for each state (its code).

    One row per corner: ``scope, ring, position, x, y, is_hole``.  Land lies on the left, so holes run clockwise.
    """
    scopes = F.explode(F.array(F.lit("all"), F.col("STATEFP")))
    return closed_rings(union_outline(kept_tracts(tracts, regions).where("geometry IS NOT NULL").select(scopes.alias("scope"), "geometry")))
