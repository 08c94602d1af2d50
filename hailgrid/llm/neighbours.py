"""Nearest neighbours by multiprobe p-stable hashing.

A table of the index cuts space into cells: each of its hash functions projects
a vector on a random normal direction and divides the line into slots.  A query
looks into its own cell and, by the distance to the slots' borders, into those
perturbed cells that are most likely to hold its neighbours.  What the tables
find is merged and ranked by the exact Euclidean distance.

Vectors travel in blocks of one cell, queries in blocks that visit one cell, so
the join has a row for each pair of blocks and not for each pair of vectors.
Vectors are blocked where they are read, so a cell that holds a large part of
all rows consists of many blocks, which Spark can spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailgrid.session import work_dir

WIDTH_SAMPLE = 1000
QUERY_BLOCK = 250
VECTOR_BLOCK = 8192
MERGE_ROWS = 500_000


@dataclass(frozen=True)
class Tables:
    """Hash functions of all tables, and how many cells a query visits in each.

    ``cut`` is a slot's width as a share of the usual distance between two vectors.
    """

    tables: int = 2
    functions: int = 5
    probes: int = 160
    cut: float = 1.2
    seed: int = 11

    def projections(self, size: int, spread: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(self.seed)
        width = self.cut * spread
        for _ in range(self.tables):
            yield rng.normal(size=(size, self.functions)) / width, rng.uniform(size=self.functions)


#: One cell that holds everything: for queries that hashing leaves short of neighbours.
EVERYTHING = Tables(tables=1, functions=0, probes=1)


def cell_keys(cells: np.ndarray, table: int) -> np.ndarray:
    """One number for each row of slot numbers; equal cells have equal keys."""
    factors = np.random.default_rng(table + 1).integers(1, 2**62, cells.shape[1], dtype=np.int64) | 1
    return (cells.astype(np.int64) * factors).sum(1) + table


def usable(ids: pa.Array, vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a matrix of the vectors that are finite and not zero; all have ``size`` components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    good = np.isfinite(values).all(1) & values.any(1)
    return ids.to_numpy(zero_copy_only=False)[good], values[good]


def blocks(vectors: DataFrame, tables: Tables, size: int, spread: float, visit: bool) -> DataFrame:
    """``cell, ids, vectors``: vectors of one cell together, or with ``visit`` the queries that look into it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.array(list(product((-1, 0, 1), repeat=tables.functions)), np.int64)
        shifts = shifts.reshape(3**tables.functions, tables.functions)
        for batch in batches:
            all_ids, all_values = usable(*batch.columns, size)
            step = QUERY_BLOCK if visit else VECTOR_BLOCK
            for at in range(0, len(all_ids), step):
                ids, values = all_ids[at:at + step], all_values[at:at + step]
                for table, (directions, offsets) in enumerate(tables.projections(size, spread)):
                    place = values @ directions + offsets
                    cells = np.floor(place)
                    keys, rows = cell_keys(cells, table), np.arange(len(ids))
                    if visit:
                        above = place - cells
                        border = np.stack([above, np.zeros_like(above), 1 - above]) ** 2
                        score = sum((border[shifts[:, f] + 1, :, f] for f in range(tables.functions)),
                                    np.zeros((len(shifts), len(ids))))
                        best = np.argsort(score, 0, kind="stable")[:tables.probes]
                        keys = (keys + (cell_keys(shifts, table) - table)[best]).ravel()
                        rows = np.tile(rows, len(best))
                    order = np.argsort(keys, kind="stable")
                    cuts = np.flatnonzero(np.diff(keys[order])) + 1
                    groups = np.split(rows[order], cuts)
                    yield pa.record_batch([pa.array(keys[order][np.concatenate([[0], cuts]).astype(int)]),
                                           pa.array([ids[g].tobytes() for g in groups], pa.binary()),
                                           pa.array([values[g].tobytes() for g in groups], pa.binary())],
                                          ["cell", "ids", "vectors"])

    return vectors.mapInArrow(pack, "cell long, ids binary, vectors binary")


def nearest_first(found: list[np.ndarray], k: int) -> np.ndarray:
    """The ``k`` nearest different vectors of each query; rows are query, vector, distance."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows["vector"], rows["distance"], rows["query"]))]
    if len(rows):
        new = np.concatenate([[True], (rows["query"][1:] != rows["query"][:-1]) | (rows["vector"][1:] != rows["vector"][:-1])])
        rows = rows[new]
        first = np.flatnonzero(np.concatenate([[True], rows["query"][1:] != rows["query"][:-1]]))
        place = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
        rows = rows[place < k]
    return rows


PAIR = np.dtype([("query", np.int64), ("vector", np.int64), ("distance", np.float64)])


def compare_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k`` nearest of one block, itself left out, by exact distance; ties go to the smaller id."""
    rough = (queries**2).sum(1)[:, None] + (values**2).sum(1) - 2 * queries @ values.T
    rough[query_ids[:, None] == ids] = np.inf
    limit = np.partition(rough, min(k, len(ids)) - 1, 1)[:, min(k, len(ids)) - 1]
    slack = 1e-9 * ((queries**2).sum(1) + (values**2).sum(1).max())
    q, v = np.nonzero((rough <= (limit + slack)[:, None]) & (rough < np.inf))
    found = np.empty(len(q), PAIR)
    found["query"], found["vector"] = query_ids[q], ids[v]
    for at in range(0, len(q), VECTOR_BLOCK):
        part = slice(at, at + VECTOR_BLOCK)
        found["distance"][part] = np.sqrt(((queries[q[part]] - values[v[part]]) ** 2).sum(1))
    return nearest_first([found], k)


def search(queries: DataFrame, vectors: DataFrame, tables: Tables, size: int, spread: float, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest vectors that the tables' cells offer."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [np.empty(0, PAIR)], 0

        def result(rows: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(rows[n]) for n in PAIR.names], ["query_id", "vec_id", "score"])

        for batch in batches:
            for qi, q, vi, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.append(compare_blocks(np.frombuffer(qi, np.int64), np.frombuffer(q).reshape(-1, size),
                                            np.frombuffer(vi, np.int64), np.frombuffer(v).reshape(-1, size), k))
                held += len(found[-1])
                if held > MERGE_ROWS:
                    found = [nearest_first(found, k)]
                    held = len(found[0])
                    if held > MERGE_ROWS // 2:
                        yield result(found[0])
                        found, held = [np.empty(0, PAIR)], 0
        yield result(nearest_first(found, k))

    visits = blocks(queries, tables, size, spread, visit=True).withColumnsRenamed({"ids": "q_ids", "vectors": "q"})
    near = visits.join(blocks(vectors, tables, size, spread, visit=False), "cell") \
        .select("q_ids", "q", "ids", "vectors").mapInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def usual_distance(vectors: DataFrame, size: int, sample: int = WIDTH_SAMPLE) -> float:
    """Median distance between vectors of a sample of up to ``sample`` rows; it only sets the cells' size."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow().combine_chunks()
    _, values = usable(rows["vec_id"].combine_chunks(), rows["embedding"].combine_chunks(), size)
    half = len(values) // 2
    apart = np.sqrt(((values[:half] - values[half:2 * half]) ** 2).sum(1))
    return float(np.median(apart[apart > 0])) if apart.any() else 1.0


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, tables: Tables | None = None) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries``, both ``vec_id, embedding``; a row for each neighbour.

    A query is never its own neighbour.  Null vectors, zero vectors, those with a null or non-finite
    component and those of another length than most take no part, and neither do rows without an id.
    Queries that find fewer than ``k`` are compared with every vector, block by block, so they get
    all there are.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    lengths = vectors.where("vec_id IS NOT NULL").groupBy(F.size("embedding").alias("n")).count().where("n > 0")
    common = lengths.orderBy(F.desc("count"), "n").first()
    size = common.n if common else 1
    queries, vectors = (df.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL")
                        .where(F.size("embedding") == size) for df in (queries, vectors))
    spread = usual_distance(vectors, size)
    folder = work_dir(spark, "neighbours")
    search(queries, vectors, tables or Tables(), size, spread, k).write.parquet(folder)
    found = spark.read.parquet(folder)
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    return found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi") \
        .unionByName(search(short, vectors, EVERYTHING, size, spread, k))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
