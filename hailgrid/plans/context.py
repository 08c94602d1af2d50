"""Shared inputs of the end-to-end jobs: tables, kept tracts and spatial indexes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.session import checkpoint_dir
from hailgrid.sources.sinks import input_fingerprint

from hailgrid.operators.scoring import variant_rows
from hailgrid.operators.spatial import SpatialIndex, build_index
from hailgrid.operators.tracts import kept_tracts
from hailgrid.sources.reports import first_delivery_reports
from hailgrid.sources.tables import Tables

# The report day the single-day jobs use when none is given.
DEFAULT_DAY = "2026-06-14"

# Session setting naming a snapshot archive (see plans.deliveries.ingest_snapshots) to read
# first-delivery report rows from, instead of joining all report rows with the delivery manifest.
ARCHIVE_SETTING = "hailgrid.reports.archive"

# Built indexes of this process, keyed by application, folder, kind and input fingerprint.
_INDEXES: dict = {}


def _reusable_index(spark: SparkSession, tables_dir: str, kind: str, inputs, build) -> SpatialIndex:
    """Build an index once per version of its input tables and reuse it across jobs.

    The index cells are checkpointed to the shared checkpoint folder, so a
    reused index never recomputes its lineage and survives lost executors.
    The key holds the size and modification time of every input file, so a
    changed table gives a new index.
    """
    paths = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in inputs]
    key = (spark.sparkContext.applicationId, tables_dir, kind, input_fingerprint(spark, paths))
    index = _INDEXES.get(key)
    if index is None:
        checkpoint_dir(spark)
        built = build()
        index = SpatialIndex(cells=built.cells.checkpoint(eager=True), cell_size=built.cell_size,
                             broadcast=built.broadcast)
        _INDEXES[key] = index
    return index


def build_coverage_index(tracts: DataFrame, regions: DataFrame, ownership: DataFrame) -> SpatialIndex:
    """Index of the kept tracts with outline flags; those with a defined density are its subset."""
    rows = variant_rows(tracts, regions, ownership, None, "combined")
    combined = rows.select("GEOID").distinct().withColumn("_combined", F.lit(True))
    marked = kept_tracts(tracts, regions).join(combined, "GEOID", "left").select(
        "GEOID", "STATEFP", "geometry", F.coalesce("_combined", F.lit(False)).alias("in_subset"))
    return build_index(marked, with_outline=True)


class HailContext:
    """Inputs read from one folder of Parquet tables, with lazily built indexes."""

    def __init__(self, spark: SparkSession, tables_dir: str, archive_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.t = Tables(spark, tables_dir)
        self.archive_dir = archive_dir or spark.conf.get(ARCHIVE_SETTING, None) or None

    @cached_property
    def kept(self) -> DataFrame:
        """Distinct, clipped tracts of the catalogue states."""
        return kept_tracts(self.t.tracts, self.t.regions)

    @cached_property
    def index(self) -> SpatialIndex:
        """Grid index of all kept tracts for strict containment.

        It is the coverage index: its outline flags cost one shuffle of the
        edges at build time and nothing for points off the boundary, and one
        index then serves both kinds of job.
        """
        return self.coverage_index

    @cached_property
    def coverage_index(self) -> SpatialIndex:
        """Grid index of all kept tracts with outline flags: overall, per state, and for the
        combined variant's tracts (those with a defined density) as the index subset."""
        def build():
            return build_coverage_index(self.t.tracts, self.t.regions, self.t.ownership)
        return _reusable_index(self.spark, self.tables_dir, "coverage", ("tracts", "regions", "ownership"), build)

    @cached_property
    def combined_coverage_index(self) -> SpatialIndex:
        """The coverage index; its subset is the combined variant's tracts (see ``covered_subset``)."""
        return self.coverage_index

    def first_reports(self, day=None) -> DataFrame:
        """Located first-delivery report rows (one day, or every dated day).

        With a snapshot archive configured the rows come from it: it holds
        exactly the first deliveries, partitioned by report day, so a
        one-day job reads one day's partition only.
        """
        if self.archive_dir:
            from pyspark.sql import functions as F
            from hailgrid.plans.deliveries import read_archive
            rows = read_archive(self.spark, self.archive_dir)
            if day is not None:
                rows = rows.where(F.col("report_day") == F.lit(day).cast("date"))
            return rows.where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull())
        return first_delivery_reports(self.t.report_files, self.t.hail_reports, day)
