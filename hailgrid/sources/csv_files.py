"""Readers of delivered CSV files: daily reports (both layouts) and tract attribute tables.

All files are read with explicit schemas.  Report days come from the file
names, never from the clock.  Attribute files are read as text and cast by
column name, because their column order is not fixed; codes are re-padded
with zeros where a spreadsheet stripped them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailgrid.functions.columns import pad_code, report_day_from_file_name
from hailgrid.operators.tracts import ownership_households
from hailgrid.sources.tables import BUCKET_COLUMNS, REPORT_COLUMNS, REPORT_ROW, require_columns

RAW_POSITIONAL = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(REPORT_COLUMNS))])


# Quotes inside quoted fields are doubled, and such fields may span lines.
DELIVERED = {"multiLine": "true", "escape": '"'}


def whole_number(column: Column | str, kind: str = "int") -> Column:
    """A count written as ``120`` or ``120.0``; null if it is neither."""
    value = F.col(column) if isinstance(column, str) else column
    number = value.try_cast("double").try_cast(kind)
    return number.alias(column) if isinstance(column, str) else number


def source_file_name() -> Column:
    """Name of the file a row came from, decoded from the URL form Spark reports (spaces as %20)."""
    encoded = F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B")
    return F.url_decode(encoded)


def scan_report_csv(spark: SparkSession, paths) -> DataFrame:
    """Rows of daily report files in the plain layout (a header line, then report lines).

    Adds ``file_name`` and ``report_day`` (null for undated names).  A
    header-only file is a valid empty day and simply contributes no rows;
    :func:`landed_report_files` lists it.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])
    df = spark.read.schema(text).options(**DELIVERED).option("header", "true").csv(paths)
    return df.select(*[whole_number(f.name) if f.dataType == T.IntegerType() else F.col(f.name).try_cast(f.dataType).alias(f.name)
                       for f in REPORT_ROW], source_file_name().alias("file_name")) \
        .withColumn("report_day", report_day_from_file_name("file_name"))


def scan_raw_report_csv(spark: SparkSession, paths) -> DataFrame:
    """Rows of raw-layout report files: a title line and other header names above the report lines.

    Columns are taken by position into the standard report columns and only
    lines whose first field is made of digits are kept, which drops the
    title and header lines.
    """
    df = spark.read.schema(RAW_POSITIONAL).options(**DELIVERED).option("header", "false").csv(paths)
    c = [F.col(f"_c{i}") for i in range(len(REPORT_COLUMNS))]
    rows = df.where(c[0].rlike("^[0-9]+$"))
    typed = rows.select(
        c[0].alias("Time"), whole_number(c[1], "int").alias("Size"), c[2].alias("Location"),
        c[3].alias("County"), c[4].alias("State"), c[5].try_cast("double").alias("Lat"),
        c[6].try_cast("double").alias("Lon"), c[7].alias("Comments"),
        source_file_name().alias("file_name"))
    return typed.withColumn("report_day", report_day_from_file_name("file_name"))


# A field is quoted if it starts with a quote and has a closing one; elsewhere a quote is a character like
# any other, as in 1.5" hail.  A record ends at a line break outside quoted fields.
FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
RECORD = rf"(?=[^\n]){FIELD}(?:,{FIELD})*+"


def parse_report_files(files: DataFrame) -> DataFrame:
    """Report rows of landed files that are table rows: ``file_id, path, content``.

    The path names feed, landing time and file; the report day comes from the file name.  A file whose first
    line starts with ``Raw`` has a title above its header.  Values are taken by position, empty ones are null,
    and unreadable numbers too.  A header-only file has no rows.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])
    raw = F.col("content").startswith("Raw ")
    parts = F.split("path", "/")
    records = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)), lambda r: ~r.isin("", "\r"))
    rows = files.select("file_id", parts[1].alias("feed"), parts[2].alias("landed"), parts[3].alias("file_name"),
                        F.when(raw, "raw").otherwise("filtered").alias("layout"),
                        F.explode(F.slice(records, F.when(raw, 3).otherwise(2), F.greatest(F.size(records), F.lit(1)))).alias("record"))
    fields = F.from_csv(F.regexp_replace("record", r"\r$", ""), text.simpleString()[7:-1].replace(":", " "), {"escape": '"', "maxCharsPerColumn": "-1"})
    own = rows.withColumn("r", fields)

    def typed(field: T.StructField) -> Column:
        value = F.nullif(F.col(f"r.{field.name}"), F.lit(""))
        number = whole_number(value) if field.dataType == T.IntegerType() else value.try_cast(field.dataType)
        return number.alias(field.name)

    return own.select("file_id", "feed", "landed", "file_name", "layout",
                      report_day_from_file_name("file_name").alias("report_day"), *map(typed, REPORT_ROW))


def scan_report_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row of the landed daily files in ``report_csv_files``."""
    return parse_report_files(spark.read.parquet(f"{tables_dir}/report_csv_files.parquet"))


def landed_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed report file (``file_name``, ``landed_at``, ``length``, ``report_day``), header-only included.

    File contents are not read: only the listing columns are selected.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv") \
        .option("recursiveFileLookup", "true").load(folder)
    name = F.url_decode(F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\+", "%2B"))
    return files.select("path", name.alias("file_name"), F.col("modificationTime").alias("landed_at"),
                        "length").withColumn("report_day", report_day_from_file_name("file_name"))


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**DELIVERED).option("header", "true").csv(path)


def scan_ownership(spark: SparkSession, paths_by_state: dict[str, str]) -> DataFrame:
    """Vehicle-ownership files, one per state, unioned by column name.

    Fails naming the state when a file lacks a bucket column.  Keys are
    zero-padded to 11 characters (never truncated) and buckets cast to
    long by name.
    """
    frames = []
    for state, path in paths_by_state.items():
        df = _read_text_columns(spark, path)
        require_columns(df, ["tract_geoid", *BUCKET_COLUMNS], f"ownership input of state {state}")
        frames.append(df.select(pad_code("tract_geoid", 11).alias("tract_geoid"),
                                *[whole_number(b, "long") for b in BUCKET_COLUMNS]))
    return union_regions(frames)


def scan_income(spark: SparkSession, path: str) -> DataFrame:
    """Income and population per tract, cast by column name with codes re-padded."""
    df = require_columns(_read_text_columns(spark, path),
                         ["tract_geoid", "state", "county", "per_capita_income", "median_income",
                          "total_population"], "income")
    return df.select(pad_code("tract_geoid", 11).alias("tract_geoid"), pad_code("state", 2).alias("state"),
                     pad_code("county", 3).alias("county"),
                     F.col("per_capita_income").try_cast("double").alias("per_capita_income"),
                     F.col("median_income").try_cast("double").alias("median_income"),
                     F.col("total_population").try_cast("double").try_cast("long").alias("total_population"))


def tract_attributes(spark: SparkSession, ownership_by_state: dict[str, str], income: str) -> DataFrame:
    """Vehicle-owning households and income of each tract, from the delivered attribute files.

    Every ownership row meets every income row of its tract; a row without partner stays, with nulls.
    """
    households = ownership_households(scan_ownership(spark, ownership_by_state))
    return households.join(scan_income(spark, income), "tract_geoid", "full").select(
        "tract_geoid", "state", "county", "households_with_vehicles", "per_capita_income", "median_income", "total_population")


def union_regions(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of per-region tables aligned by column name (missing columns become null)."""
    if not frames:
        raise ValueError("no regional inputs to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
