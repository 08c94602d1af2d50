"""GeoJSON feature collections written and read as distributed jobs.

A FeatureCollection is one JSON document and cannot be split, so large
layers are written as bounded shards: features are serialised with
``to_json`` on the executors, grouped into shards of at most
``max_features`` per (partition value, shard), fewer if they are long, and each shard is written as
one line holding a complete FeatureCollection with ``name`` and ``crs``
members.  Partitions that have no features (a state without reports) still
get one empty collection.  Reading parses each line back and explodes the
features; ``coordinates`` are kept as raw JSON text and decoded by geometry
type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailgrid.session import work_dir
from hailgrid.sources.sinks import empty_files, read_text
from hailgrid.sources.tables import GEOMETRY_TYPE

CRS_NAMES = {4269: "urn:ogc:def:crs:EPSG::4269", 4326: "urn:ogc:def:crs:OGC:1.3:CRS84"}
DEFAULT_MAX_FEATURES = 5000
# Detailed polygons take far more text than plain ones, and a task holds a whole shard.
SHARD_BYTES = 2 * 1024 * 1024


def polygon_geometry(col: str = "geometry") -> Column:
    """A tract polygon (parts, rings, vertices) as a GeoJSON MultiPolygon; null geometry stays null."""
    return F.when(F.col(col).isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"),
                                                     F.col(col).alias("coordinates")))


def point_geometry(lon: str = "Lon", lat: str = "Lat") -> Column:
    """A GeoJSON Point from longitude and latitude columns."""
    return F.struct(F.lit("Point").alias("type"),
                    F.array(F.col(lon).cast("double"), F.col(lat).cast("double")).alias("coordinates"))


def _finite_properties(df: DataFrame, names) -> Column:
    """Properties struct with non-finite doubles as null (GeoJSON has no infinity or NaN)."""
    types = dict(df.dtypes)
    fields = []
    for n in names:
        c = F.col(n)
        if types[n] in ("double", "float"):
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)
        fields.append(c.alias(n))
    return F.struct(*fields)


def write_feature_collections(df: DataFrame, path: str, geometry: Column, properties,
                              name: str, srid: int = 4269, partition_col: str | None = None,
                              partition_values: DataFrame | None = None,
                              max_features: int = DEFAULT_MAX_FEATURES) -> None:
    """Write ``df`` as GeoJSON feature collections under ``path`` (a new folder).

    ``partition_col`` splits the output into one folder per value;
    ``partition_values`` (one column of that name) lists values that must
    get an empty collection when they have no features.
    """
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"),
                                 _finite_properties(df, properties).alias("properties"),
                                 geometry.alias("geometry")),
                        {"ignoreNullFields": "false"})
    keys = [partition_col] if partition_col else []
    feats = df.select(*keys, feature.alias("f"))
    # Features are spread over shards by hash; a shard holds about max_features features, or SHARD_BYTES of text.
    shards = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / max_features), F.ceil(F.sum(F.octet_length("f")) / SHARD_BYTES))
    counts = feats.groupBy(*keys).agg(shards.alias("_shards"))
    if keys:
        feats = feats.join(F.broadcast(counts), keys) \
            .withColumn("_shard", F.pmod(F.xxhash64("f", F.monotonically_increasing_id()), F.col("_shards"))).drop("_shards")
    else:
        feats = feats.withColumn("_shard", F.pmod(F.xxhash64("f", F.monotonically_increasing_id()), F.lit(counts.first()["_shards"])))
    grouped = feats.groupBy(*keys, "_shard").agg(F.collect_list("f").alias("fs"))
    if partition_values is not None and keys:
        empty = partition_values.select(partition_col).distinct() \
            .join(grouped.select(partition_col).distinct(), keys, "left_anti") \
            .select(partition_col, F.lit(-1).cast("long").alias("_shard"),
                    F.array().cast("array<string>").alias("fs"))
        grouped = grouped.unionByName(empty)
    header = ('{"type":"FeatureCollection","name":"' + name + '","crs":{"type":"name","properties":'
              '{"name":"' + CRS_NAMES.get(srid, f"urn:ogc:def:crs:EPSG::{srid}") + '"}},"features":[')
    doc = F.concat(F.lit(header), F.array_join("fs", ","), F.lit("]}"))
    out = grouped.select(*keys, doc.alias("value"))
    writer = out.write.mode("errorifexists")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.text(path)


def decoded_geometry() -> list[Column]:
    """``geometry_type, geometry, lon, lat`` of the feature ``f``, whose coordinates are JSON text."""
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    multi = F.from_json(coords, GEOMETRY_TYPE)
    single = F.from_json(coords, T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
    point = F.from_json(coords, T.ArrayType(T.DoubleType()))
    geometry = (F.when(gtype == "MultiPolygon", multi)
                .when(gtype == "Polygon", F.array(single)))
    return [gtype.alias("geometry_type"), geometry.alias("geometry"),
            F.when(gtype == "Point", point[0]).alias("lon"), F.when(gtype == "Point", point[1]).alias("lat")]


def _one_row_each(docs: DataFrame) -> DataFrame:
    """Features ``f`` of documents beside their other columns.

    These must be columns of their own: a field taken from the parsed document after the explode would
    put the whole document into the row of each feature.  An inner explode would first parse each document
    again to see whether it has features.
    """
    others = [c for c in docs.columns if c != "features"]
    return docs.select(*others, F.posexplode_outer("features").alias("_at", "f")).where("_at IS NOT NULL").drop("_at")


def _count(text: str, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark)))


def _top_level_parts(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files cut into parts, each with one object of the document's top level and the text before it.

    Columns: ``file``, ``part`` (its number), ``text``, how many lists of the top level are open where the part starts
    (``lists``) and where it ends (``lists_after``), and whether the document ends there (``closed``).  The text closes
    what it leaves open.

    Files are read in pieces that end with a brace.  Running counts of quotes, braces and brackets tell where a piece
    stands, so no task holds more text than that of a few objects.
    """
    folder = work_dir(spark, "feature-pieces")
    # Where a piece stands depends only on the marks that remain without escapes and other characters.
    marks = F.regexp_replace(F.regexp_replace("value", r"\\.", ""), r'[^"{\[\]]+', "")
    spark.read.option("recursiveFileLookup", "true").option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")).alias("at"),
        F.concat("value", F.lit("}")).alias("value"), marks.alias("marks")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    order = Window.partitionBy("file").orderBy("at")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    # Braces and brackets inside strings do not count, nor does the closing brace of a piece that ends inside one.
    quoted = F.coalesce(F.sum(_count("marks", '"')).over(before), F.lit(0)) % 2
    placed = pieces.select("file", "at", "marks", quoted.alias("quoted")) \
        .withColumn("ends", (_count("marks", '"') + F.col("quoted")) % 2 == 0) \
        .withColumn("marks", F.regexp_replace(F.concat(F.repeat(F.lit('"'), F.col("quoted").cast("int")), "marks"), r'"[^"]*("|\z)', "")) \
        .withColumn("depth", F.sum(_count("marks", "{") - F.col("ends").cast("int")).over(so_far)) \
        .withColumn("lists", F.sum(_count("marks", "[") - _count("marks", "]")).over(so_far)) \
        .select("file", "at", "depth", "lists", (F.col("lists") - _count("marks", "[") + _count("marks", "]")).alias("lists_before"),
                F.sum((F.col("ends") & (F.col("depth") <= 1)).cast("int")).over(before).alias("part"),
                F.sum((F.col("ends") & (F.col("depth") <= 0)).cast("int")).over(before).alias("documents")) \
        .fillna(0, ["part", "documents"]).where("documents = 0")
    parts = pieces.select("file", "at", "value").join(placed, ["file", "at"]).groupBy("file", "part").agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("pieces"),
        F.min(F.struct("at", "lists_before")).alias("first"), F.max(F.struct("at", "lists", "depth")).alias("last"))
    text = F.regexp_replace(F.array_join(F.transform("pieces", lambda p: p["value"]), ""), r"\A\s*,", "")
    end = F.when(F.col("last.depth") > 0, F.concat(F.repeat(F.lit("]"), F.col("last.lists").cast("int")), F.lit("}"))).otherwise("")
    return parts.select("file", "part", F.col("first.lists_before").cast("int").alias("lists"), F.col("last.lists").alias("lists_after"),
                        (F.col("last.depth") <= 0).alias("closed"), F.concat(text, end).alias("text"))


def import_feature_collections(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Features of GeoJSON files as other tools write them, one document a file over any number of lines.

    Returns the typed ``properties`` (null if absent), ``geometry_type``, ``geometry``, ``lon``, ``lat`` and
    ``srid``, taken from the document's ``crs`` member and 4326 without one.  Files are cut into their features
    first, so a task never holds a whole document.  A file without a FeatureCollection is an error that names it.
    """
    if empty := empty_files(spark, path):
        raise ValueError(f"no FeatureCollection in {empty[0]}")

    def document(list_name: Column) -> Column:
        opened = F.concat(F.lit('{"'), list_name, F.lit('":'), F.repeat(F.lit("["), F.col("lists")))
        return F.concat(F.when(F.col("part") == 0, "").when(F.col("lists") > 0, opened).otherwise("{"), "text")

    folder = work_dir(spark, "feature-parts")
    members = F.from_json(document(F.lit("")), "type string, crs struct<properties:struct<name:string>>")
    _top_level_parts(spark, path).withColumns({"names": F.json_object_keys(document(F.lit(""))), "members": members}).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    # A list of the top level that holds objects goes on over many parts; the first of them has its name.
    opens = (F.col("lists_after") > 0) & ((F.col("lists") == 0) | (F.size("names") > 1))
    files = parts.groupBy("file").agg(
        F.max("members.type").alias("type"), F.max("members.crs.properties.name").alias("crs"), F.max("closed").alias("closed"),
        F.count_if(F.col("names").isNull()).alias("unreadable"),
        F.sort_array(F.collect_list(F.when(opens, F.struct("part", F.element_at("names", -1).alias("name")))), asc=False).alias("opened"))
    complete = F.col("closed") & (F.col("unreadable") == 0) & F.col("type").eqNullSafe("FeatureCollection")
    if other := files.where(~complete).select("file").first():
        raise ValueError(f"no FeatureCollection in {other.file}")

    shape = "struct<type:string,coordinates:string>"
    feature = f"struct<properties:{properties.simpleString()},geometry:{shape}>"
    list_name = F.when(F.filter("opened", lambda o: o["part"] < F.col("part"))[0]["name"] == "features", "features").otherwise("")
    srid = F.when(F.col("crs").isNull() | F.col("crs").contains("CRS84"), 4326).otherwise(F.regexp_extract("crs", "([0-9]+)$", 1).try_cast("int"))
    docs = parts.join(files, "file").select(F.from_json(document(list_name), f"struct<features:array<{feature}>>").alias("d"), srid.alias("srid"))
    return _one_row_each(docs.select("d.features", "srid")).select("f.properties.*", *decoded_geometry(), "srid")


def read_feature_collections(spark: SparkSession, path: str,
                             properties: T.StructType | None = None) -> DataFrame:
    """Rows of ``collection_name``, ``properties`` and ``geometry_type`` plus decoded geometry.

    ``properties`` gives typed property columns; without it they come back
    as a ``map<string,string>``.  Polygons decode to ``geometry``
    (parts, rings, vertices), points to ``lon`` / ``lat``.  Partition
    folders written by :func:`write_feature_collections` come back as
    columns.
    """
    raw = read_text(spark, path)
    part_cols = [c for c in raw.columns if c != "value"]
    props_type = properties if properties is not None else T.MapType(T.StringType(), T.StringType())
    schema = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("properties", props_type),
            T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                                    T.StructField("coordinates", T.StringType())])),
        ]))),
    ])
    docs = raw.select(*part_cols, F.from_json("value", schema).alias("d"))
    feats = _one_row_each(docs.select(*part_cols, F.col("d.name").alias("collection_name"), "d.features"))
    prop_cols = ([F.col(f"f.properties.{f.name}").alias(f.name) for f in properties.fields]
                 if properties is not None else [F.col("f.properties").alias("properties")])
    return feats.select(*part_cols, "collection_name", *prop_cols,
                        *decoded_geometry())
