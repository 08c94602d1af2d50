"""The tract dimension: kept tracts and their attribute measures.

A tract is kept when its state is in the region catalogue and, for states
with a longitude cut-off, its internal point lies west of it.  Tracts are
whole polygons; the cut-off never splits one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.columns import (
    households_with_vehicles, land_area_km2, safe_density, to_number,
)
from hailgrid.sources.tables import BUCKET_COLUMNS, require_columns

TRACT_KEY = "GEOID"


def distinct_tracts(tracts: DataFrame) -> DataFrame:
    """One row per GEOID; rows sharing a GEOID are copies of each other."""
    return tracts.dropDuplicates([TRACT_KEY])


def clip_regions(tracts: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep tracts of catalogue states west of the state's cut-off (null cut-off keeps all)."""
    r = regions.select(F.col("statefp").alias("STATEFP"), "max_lon")
    lon = to_number("INTPTLON")
    return tracts.join(r, "STATEFP", "inner") \
        .where(F.col("max_lon").isNull() | (lon < F.col("max_lon"))) \
        .drop("max_lon")


def kept_tracts(tracts: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct tracts of the catalogue states after the longitude clip."""
    return distinct_tracts(clip_regions(tracts, regions))


def ownership_households(ownership: DataFrame, input_name: str = "ownership") -> DataFrame:
    """``tract_geoid, households_with_vehicles`` per ownership row (fails naming a missing bucket)."""
    require_columns(ownership, ("tract_geoid", *BUCKET_COLUMNS), input_name)
    return ownership.select("tract_geoid",
                            households_with_vehicles(BUCKET_COLUMNS).alias("households_with_vehicles"))


def join_ownership(tracts: DataFrame, ownership: DataFrame) -> DataFrame:
    """Left join of per-row household totals; k matching rows give k rows, none gives 0 households."""
    own = ownership_households(ownership)
    j = tracts.join(own, tracts[TRACT_KEY] == own["tract_geoid"], "left").drop("tract_geoid")
    return j.withColumn("households_with_vehicles",
                        F.coalesce("households_with_vehicles", F.lit(0).cast("long")))


def join_income(tracts: DataFrame, income: DataFrame) -> DataFrame:
    """Left join of the three income measures; m matching rows give m rows."""
    inc = income.select("tract_geoid", "per_capita_income", "median_income", "total_population")
    return tracts.join(inc, tracts[TRACT_KEY] == inc["tract_geoid"], "left").drop("tract_geoid")


def with_row_multiplicity(df: DataFrame, name: str = "_rows") -> DataFrame:
    """Number of rows sharing each GEOID (attribute joins multiply rows)."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(TRACT_KEY)))


def enrich_tracts(tracts: DataFrame, regions: DataFrame, ownership: DataFrame,
                  income: DataFrame | None = None, keep_geometry: bool = False) -> DataFrame:
    """Kept tracts with households, land area, unrounded densities and (optionally) income.

    Densities follow spreadsheet division: x/0 is +inf for x > 0; 0/0 or a
    missing operand gives null.  Rounding and filling belong to the scoring
    variants.
    """
    cols = ["GEOID", "STATEFP", "COUNTYFP", "ALAND"] + (["geometry"] if keep_geometry else [])
    t = kept_tracts(tracts, regions).select(*cols)
    t = join_ownership(t, ownership)
    if income is not None:
        t = join_income(t, income)
    t = t.withColumn("land_area_km2", land_area_km2("ALAND")) \
         .withColumn("car_ownership_density", safe_density("households_with_vehicles", "land_area_km2"))
    if income is not None:
        t = t.withColumn("population_density", safe_density("total_population", "land_area_km2"))
    return t
