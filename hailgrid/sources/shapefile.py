"""Bulk reader of tract boundary file sets (ESRI shapefiles) into the tract table.

A boundary set is ``<stem>.shp`` (shapes), ``<stem>.dbf`` (attributes),
``<stem>.prj`` (coordinate system) and optionally ``<stem>.cpg`` (text
encoding), and covers one county or state.  Spark brings the files of a set
together in one row, and a small byte-level helper following the published
shapefile and dBASE layouts turns each set into tract rows.

Decoding rules: polygon records (plain, Z and M) become parts of rings;
clockwise rings are shells, and each counter-clockwise ring is a hole of the
shell around it, wherever that stands in the record; null shapes give null
geometry; dBASE rows flagged as deleted are skipped together with their
shape; text is decoded with the ``.cpg`` encoding (default UTF-8, falling
back to Latin-1).
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hailgrid.sources.tables import TRACTS

# Ship the decoder to Python workers by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTENSIONS = ("shp", "dbf", "prj", "cpg")
REQUIRED_FIELDS = ("STATEFP", "GEOID", "ALAND", "INTPTLON")
LONG_FIELDS = {"ALAND", "AWATER"}


def srid_from_prj(prj: str | None) -> int | None:
    """EPSG code of NAD83 or WGS84 degrees; null for anything else, projected coordinates included."""
    text = (prj or "").strip().upper()
    if not text.startswith("GEOGCS"):
        return None
    if "NAD83" in text or "NORTH_AMERICAN_1983" in text or "NORTH_AMERICAN_DATUM_1983" in text:
        return 4269
    if "WGS_1984" in text or "WGS84" in text:
        return 4326
    return None


def read_dbf(data: bytes, encoding: str) -> list[dict | None]:
    """Records of a dBASE table; deleted records are ``None`` (their shape is skipped too)."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while pos < header_len - 1 and data[pos] != 0x0D:
        desc = data[pos:pos + 32]
        name = desc[:11].split(b"\x00")[0].decode("ascii", "replace").strip()
        fields.append((name, chr(desc[11]), desc[16]))
        pos += 32
    records = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = data[start:start + record_len]
        if not rec or rec[:1] == b"*":
            records.append(None)
            continue
        values, off = {}, 1
        for name, ftype, length in fields:
            raw = rec[off:off + length]
            off += length
            try:
                text = raw.decode(encoding)
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            values[name] = text.strip()
        records.append(values)
    return records


def _signed_area(ring: list[list[float]]) -> float:
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1] for i in range(len(ring) - 1)) / 2.0


def _inside(point: list[float], ring: list[list[float]]) -> bool:
    """Whether a ray from the point towards +x crosses the ring an odd number of times."""
    x, y = point
    crossings = sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                    for a, b in zip(ring, ring[1:]))
    return crossings % 2 == 1


def polygon_parts(rings: list[list[list[float]]]) -> list[list]:
    """Shells in order, each with its holes; a hole belongs to the smallest shell that holds most of its corners."""
    parts = [[ring] for ring in rings if _signed_area(ring) <= 0]
    for hole in (ring for ring in rings if _signed_area(ring) > 0):
        if not parts:
            return [[ring] for ring in rings]
        around = parts if len(parts) == 1 else \
            [p for p in parts if 2 * sum(_inside(corner, p[0]) for corner in hole[1:]) > len(hole) - 1]
        min(around or parts, key=lambda p: abs(_signed_area(p[0]))).append(hole)
    return parts


def read_shp(data: bytes) -> list[list | None]:
    """Polygon records of a shapefile as parts of rings of ``[x, y]``; null shapes are ``None``."""
    shapes, pos = [], 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", content[:4])[0] if len(content) >= 4 else 0
        if shape_type == 0:
            shapes.append(None)
            continue
        if shape_type not in (5, 15, 25):
            raise ValueError(f"unsupported shape type {shape_type}")
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
        coords = struct.unpack(f"<{2 * n_points}d", content[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
        points = [[coords[2 * k], coords[2 * k + 1]] for k in range(n_points)]
        rings = [points[s:e] for s, e in zip(starts, starts[1:] + [n_points])]
        shapes.append(polygon_parts(rings))
    return shapes


def tract_rows(stem: str, shp: bytes | None, dbf: bytes | None, prj: bytes | None, cpg: bytes | None) -> list[dict]:
    """The tracts of one boundary set."""
    if shp is None or dbf is None:
        raise ValueError(f"boundary set {stem} lacks its shapes or its attributes")
    encoding = (cpg or b"").decode("ascii", "replace").strip() or "utf-8"
    srid = srid_from_prj(prj.decode("utf-8", "replace") if prj else None)
    names = [f.name for f in TRACTS if f.name not in ("geometry", "srid")]
    rows = []
    for attributes, shape in zip(read_dbf(dbf, encoding), read_shp(shp), strict=True):
        if attributes is None:
            continue
        if missing := [f for f in REQUIRED_FIELDS if f not in attributes]:
            raise ValueError(f"boundary set {stem} is missing required fields: {', '.join(missing)}")
        row = {name: attributes.get(name) or None for name in names}
        numbers = {name: int(float(row[name])) for name in LONG_FIELDS if row[name]}
        rows.append(row | numbers | {"geometry": shape, "srid": srid})
    return rows


def read_boundary_sets(files: DataFrame) -> DataFrame:
    """The tract table held by landed boundary files (``path, content``); repeated records stay repeated.

    A set without its shapes or attributes, or without a required field, is an error that names the set.
    """
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    sets = files.select(F.regexp_replace("path", r"\.[A-Za-z]+$", "").alias("stem"), ext.alias("ext"), "content") \
        .where(F.col("ext").isin(*EXTENSIONS)).groupBy("stem") \
        .agg(*[F.max(F.when(F.col("ext") == e, F.col("content"))).alias(e) for e in EXTENSIONS])
    schema = to_arrow_schema(TRACTS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield pa.RecordBatch.from_pylist(tract_rows(*(value.as_py() for value in row)), schema)

    return sets.mapInArrow(decode, TRACTS)


def scan_boundary_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The tract table held by all boundary sets below a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.{shp,dbf,prj,cpg,SHP,DBF,PRJ,CPG}").load(folder)
    return read_boundary_sets(files.select("path", "content"))


def scan_tract_boundary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tract of the landed boundary files in ``boundary_files``."""
    return read_boundary_sets(spark.read.parquet(f"{tables_dir}/boundary_files.parquet"))
