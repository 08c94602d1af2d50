"""Explicit schemas and readers for the six input tables.

Every table is read with its declared schema, never an inferred one, so a
column that changed type upstream fails loudly instead of silently changing
the meaning of a key (census codes must stay text to keep leading zeros).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight household buckets, 1 to 8+ vehicles, in their natural order.
BUCKET_COLUMNS = (
    "households_with_1_vehicle",
    "households_with_2_vehicles",
    "households_with_3_vehicles",
    "households_with_4_vehicles",
    "households_with_5_vehicles",
    "households_with_6_vehicles",
    "households_with_7_vehicles",
    "households_with_8_or_more_vehicles",
)

# The eight columns of a daily report file, in file order.
REPORT_COLUMNS = ("Time", "Size", "Location", "County", "State", "Lat", "Lon", "Comments")

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

REGIONS = T.StructType([
    T.StructField("statefp", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("max_lon", T.DoubleType()),
])

TRACTS = T.StructType([
    T.StructField("STATEFP", T.StringType()),
    T.StructField("COUNTYFP", T.StringType()),
    T.StructField("TRACTCE", T.StringType()),
    T.StructField("GEOID", T.StringType()),
    T.StructField("GEOIDFQ", T.StringType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("NAMELSAD", T.StringType()),
    T.StructField("MTFCC", T.StringType()),
    T.StructField("FUNCSTAT", T.StringType()),
    T.StructField("ALAND", T.LongType()),
    T.StructField("AWATER", T.LongType()),
    T.StructField("INTPTLAT", T.StringType()),
    T.StructField("INTPTLON", T.StringType()),
    T.StructField("geometry", GEOMETRY_TYPE),
    T.StructField("srid", T.IntegerType()),
])

OWNERSHIP = T.StructType(
    [T.StructField("tract_geoid", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in BUCKET_COLUMNS])

INCOME = T.StructType([
    T.StructField("tract_geoid", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("per_capita_income", T.DoubleType()),
    T.StructField("median_income", T.DoubleType()),
    T.StructField("total_population", T.LongType()),
])

REPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("layout", T.StringType()),
    T.StructField("title_line", T.StringType()),
    T.StructField("header_line", T.StringType()),
])

REPORT_FIELDS = [
    T.StructField("Time", T.StringType()),
    T.StructField("Size", T.IntegerType()),
    T.StructField("Location", T.StringType()),
    T.StructField("County", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Lon", T.DoubleType()),
    T.StructField("Comments", T.StringType()),
]

REPORT_ROW = T.StructType(REPORT_FIELDS)

HAIL_REPORTS = T.StructType([T.StructField("file_id", T.LongType())] + REPORT_FIELDS)

SCHEMAS = {
    "regions": REGIONS,
    "tracts": TRACTS,
    "ownership": OWNERSHIP,
    "income": INCOME,
    "report_files": REPORT_FILES,
    "hail_reports": HAIL_REPORTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema; fail if it lacks a declared column."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def require_columns(df: DataFrame, names, input_name: str) -> DataFrame:
    """Fail, naming the input, when any of ``names`` is not a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{input_name} is missing required columns: {', '.join(missing)}")
    return df
