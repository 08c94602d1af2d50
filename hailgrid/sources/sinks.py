"""Parquet sinks with idempotent, partition-scoped overwrites."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the path's file system (local, HDFS, object stores)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths) -> tuple:
    """Total size, file count and latest modification time of each path (file or folder)."""
    out = []
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        if not fs.exists(hpath):
            out.append((path, None))
            continue
        files = fs.listFiles(hpath, True)
        size, count, latest = 0, 0, 0
        while files.hasNext():
            st = files.next()
            size += st.getLen()
            count += 1
            latest = max(latest, st.getModificationTime())
        out.append((path, size, count, latest))
    return tuple(out)


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Data files without content below ``path``; Spark's readers pass over them in silence."""
    fs, hpath = _fs_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        st = files.next()
        if st.getLen() == 0 and not st.getPath().getName().startswith(("_", ".")):
            found.append(st.getPath().toString())
    return found


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark output folder is complete when its ``_SUCCESS`` marker exists."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


SCHEMA_FILE = "_schema.json"


def remember_schema(df: DataFrame, path: str) -> None:
    """Store the schema of a saved table in its folder, so that it can be read even if it has no rows."""
    fs, hpath = _fs_path(df.sparkSession, os.path.join(path, SCHEMA_FILE))
    stream = fs.create(hpath, True)
    stream.write(bytearray(df.schema.json(), "utf-8"))
    stream.close()


def saved_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema stored by :func:`remember_schema`, or None."""
    if not path_exists(spark, os.path.join(path, SCHEMA_FILE)):
        return None
    fs, hpath = _fs_path(spark, os.path.join(path, SCHEMA_FILE))
    stream = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return T.StructType.fromJson(json.loads(text))


def save_table(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a new Parquet table at ``path`` together with its schema."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_cols) if partition_cols else writer).parquet(path)
    remember_schema(df, path)


def write_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running a job for the same keys rewrites those partitions in place,
    so a retry after a failure never duplicates rows.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).format(fmt).save(path)
    finally:
        spark.conf.set(key, previous)
    remember_schema(df, path)


def write_table(df: DataFrame, path: str, partition_cols=(), sort_cols=()) -> None:
    """Write a new table at ``path`` (which must not exist), optionally partitioned and clustered."""
    w = df
    if sort_cols:
        w = w.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    writer = w.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def _read_with_text_partitions(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return spark.read.format(fmt).load(path)
    finally:
        spark.conf.set(key, previous)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with partition folder values kept as text."""
    return _read_with_text_partitions(spark, path, "text")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with partition values kept as text (codes keep their leading zeros).

    A table saved with its schema is read with it, rows or none.  Otherwise a ``report_day`` partition
    column is cast back to a date.
    """
    if (schema := saved_schema(spark, path)) is not None:
        return spark.read.schema(schema).parquet(path)
    df = _read_with_text_partitions(spark, path, "parquet")
    if "report_day" in df.columns and dict(df.dtypes)["report_day"] == "string":
        df = df.withColumn("report_day", df["report_day"].cast("date"))
    return df


VERSION_PREFIX = "run="


def new_version(base: str) -> str:
    """A fresh version folder below ``base`` (``run=<UTC time>-<random>``; names sort by time).

    Saved outputs are written into new versions and never over older ones,
    so no run ever deletes what an earlier run (or anyone else) wrote.
    """
    import datetime as dt
    import uuid
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(base, f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def complete_versions(spark: SparkSession, base: str, required=("",)) -> list[str]:
    """Names of the versions below ``base`` whose ``required`` outputs all carry a success marker, newest first."""
    fs, hpath = _fs_path(spark, base)
    if not fs.exists(hpath):
        return []
    names = sorted((st.getPath().getName() for st in fs.listStatus(hpath)
                    if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)), reverse=True)
    return [name for name in names if all(is_complete(spark, os.path.join(base, name, r)) for r in required)]


def latest_complete_version(spark: SparkSession, base: str, required) -> str | None:
    """Newest version below ``base`` whose ``required`` outputs all carry a success marker."""
    names = complete_versions(spark, base, required)
    return os.path.join(base, names[0]) if names else None
