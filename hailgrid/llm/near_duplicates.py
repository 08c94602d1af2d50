"""Joining texts whose word groups overlap, and the classes of near duplicates that follow.

Two texts are linked when the Jaccard similarity of their groups of five words is
at least 0.8.  Texts with the same groups are one text here from the start.

MinHash values in bands propose candidates.  The texts of a band are dealt into blocks,
and every block meets every other one and itself, so rows follow blocks and not pairs,
and a band with very many texts is spread over many tasks.  Inside, each pair is looked
at in the first band that it shares.  Its MinHash values are compared a few at a time;
it is dropped as soon as the probability that the similarity reaches the threshold, given
the matches so far, falls below a tolerance.  The texts of the others are compared
exactly.  What is linked in the end is one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.llm.columns import free_name, own_columns
from hailgrid.llm.repeated_passages import Words
from hailgrid.session import work_dir

GROUP_WORDS = 5
THRESHOLD = 0.8
BANDS = 24
BAND_VALUES = 5
VALUES = BANDS * BAND_VALUES
STEP = 10
TOLERANCE = 1e-5
PART = 4096
BLOCK_TEXTS = 256
TABLE_CELLS = 1 << 21

_random = np.random.default_rng(8)
FACTORS = _random.integers(0, 2**31, (VALUES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, (VALUES, 1), np.uint32)


def word_groups(text: str | None) -> np.ndarray:
    """Hashes of the different groups of five words, in lower case; a shorter text is one group."""
    words = Words((text or "").lower())
    first = np.arange(max(len(words) - GROUP_WORDS + 1, min(len(words), 1)))
    return np.unique(words.runs(first, np.minimum(first + GROUP_WORDS, len(words)) - 1)) if len(first) else first


def min_hashes(groups: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the groups."""
    short = (groups.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    best = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), PART):
        np.minimum(best, (short[at:at + PART] * FACTORS + OFFSETS).min(1), out=best)
    return best


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """After each step of compared values, the fewest matches with which a pair may go on.

    With an even prior, the similarity after m matches of n follows a beta distribution; its weight above
    the threshold is the chance of at most m successes in n + 1 trials that succeed at the threshold.
    """
    fewest = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return np.array(fewest)


SKETCH = "key long, same long, hashes binary"


def sketch(texts: DataFrame) -> DataFrame:
    """MinHash values of each text, and a hash of all its groups; texts without words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(*batch.columns, strict=True):
                groups = word_groups(text.as_py())
                if len(groups):
                    mixed = (groups.view(np.uint64) ^ np.uint64(len(groups))) * np.uint64(0xD6E8FEB86659FD93)
                    rows.append((key.as_py(), int((mixed ^ (mixed >> np.uint64(32))).sum().view(np.int64)),
                                 min_hashes(groups).tobytes()))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                  ["key", "same", "hashes"])

    return texts.select("key", "text").mapInArrow(run, SKETCH)


def shared_groups(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many groups the sets ``a[k]`` and ``b[k]`` have in common, for each k."""
    left, row = np.unique(a, return_inverse=True)
    right, column = np.unique(b, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    groups = np.concatenate(sets)
    order = np.argsort(groups, kind="stable")
    groups, owner = groups[order], owner[order]
    # A group that only one text has is in no intersection.
    same = groups[1:] == groups[:-1]
    often = np.append(same, False) | np.concatenate([[False], same])
    groups, owner = groups[often], owner[often]
    number = np.cumsum(np.concatenate([[0], groups[1:] != groups[:-1]])) if len(groups) else groups
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(1, TABLE_CELLS // len(sets))
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, [first, first + width]))
        member = np.zeros((len(sets), min(width, int(number[-1]) + 1 - first)), np.float32)
        member[owner[part], number[part] - first] = 1
        common += member[left] @ member[right].T
    return common[row, column].astype(np.int64)


def block_links(band: int, sides: np.ndarray, hashes: np.ndarray, texts: pa.Array, fewest: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of similar texts that share ``band`` and none before it.

    With two ``sides``, only texts of different sides are paired.
    """
    if sides.any():
        one, other = np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)
        a, b = np.repeat(one, len(other)), np.tile(other, len(one))
    else:
        a, b = np.triu_indices(len(sides), 1)
    for earlier in range(band):
        values = hashes[:, earlier * BAND_VALUES:(earlier + 1) * BAND_VALUES]
        new = values[a, 0] != values[b, 0]
        met = np.flatnonzero(~new)
        new[met] = (values[a[met]] != values[b[met]]).any(1)
        a, b = a[new], b[new]
    values = slice(band * BAND_VALUES, (band + 1) * BAND_VALUES)
    met = (hashes[a, values] == hashes[b, values]).all(1)
    a, b = a[met], b[met]
    matches = np.zeros(len(a), np.int64)
    for step, least in enumerate(fewest):
        values = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (hashes[a, values] == hashes[b, values]).sum(1)
        likely = matches >= least
        a, b, matches = a[likely], b[likely], matches[likely]
    if not len(a):
        return a, b
    used, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    sets = [word_groups(texts[k].as_py()) for k in used.tolist()]
    sizes = np.array([len(s) for s in sets])
    at_a, at_b = places[:len(a)], places[len(a):]
    shared = shared_groups(sets, at_a, at_b)
    good = shared >= threshold * (sizes[at_a] + sizes[at_b] - shared)
    return a[good], b[good]


def smallest_linked(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each key, the smallest one that the links between places ``a`` and ``b`` lead to."""
    least = keys.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            return least


MEETING = "block long, band int, side int, key long, hashes binary, text string"


def linked(meetings: DataFrame, threshold: float) -> DataFrame:
    """``a, b, n``: each text that is similar to others of its block, the smallest key it is linked with, and its links.

    ``meetings`` has the columns of ``MEETING``, a row for each text of a block; blocks are whole and in order.
    """
    fewest = least_matches(threshold, TOLERANCE)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            block, band, side, key = (rows.column(c).to_numpy() for c in range(4))
            hashes = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint32).reshape(-1, VALUES)
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            found = [np.empty((3, 0), np.int64)]
            for low, high in zip(cuts, cuts[1:]):
                own = slice(low, high)
                a, b = block_links(int(band[low]), side[own], hashes[own], rows.column(5).slice(low, high - low), fewest, threshold)
                if len(a):
                    places, n = np.unique(np.concatenate([a, b]), return_counts=True)
                    found.append(np.stack([key[own][places], smallest_linked(key[own], a, b)[places], n]))
            return pa.record_batch(list(map(pa.array, np.concatenate(found, 1))), ["a", "b", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last block of a batch may go on in the next one.
            blocks = batch.column(0).to_numpy()
            last = int(np.searchsorted(blocks, blocks[-1]))
            if held and (last or held[-1].column(0)[-1].as_py() != blocks[0]):
                yield result([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield result([batch.slice(0, last)])
            held.append(batch.slice(last))
        if held:
            yield result(held)

    return meetings.select(*(c.split()[0] for c in MEETING.split(", "))).mapInArrow(compare, "a long, b long, n long")


def classes_of(links: DataFrame, folder: str) -> DataFrame:
    """``key, class`` of everything linked; the class is its smallest key.

    Each round, a key takes the smallest class among its neighbours and then that class's own class.  Rounds
    are written below ``folder``, so a lost executor costs no more than the round.
    """
    spark = links.sparkSession
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("class")).withColumnRenamed("a", "key")
    for turn in count():
        found.write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        if turn and now.where("moved").isEmpty():
            break
        now = now.select("key", "class")
        near = both.join(now.toDF("b", "class"), "b").groupBy("a").agg(F.min("class").alias("near"))
        new = now.join(near.withColumnRenamed("a", "key"), "key").select("key", "class", F.least("class", "near").alias("new"))
        up = now.toDF("new", "above")
        found = new.join(up, "new", "left").select("key", F.least("new", "above").alias("class"),
                                                   (F.least("new", "above") < F.col("class")).alias("moved"))
    return now.select("key", "class")


def link_texts(texts: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """``key, class`` of all texts with words, and ``first, n_links`` of those that are similar to different texts."""
    spark = texts.sparkSession
    folder = work_dir(spark, "near-duplicates")
    sketch(texts).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    first = sketches.groupBy("same").agg(F.min("key").alias("key"))
    different = sketches.join(first, ["same", "key"], "left_semi").dropDuplicates(["key"])
    size = 4 * BAND_VALUES
    bands = different.select("key", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("hashes", i * size + 1, size)) for i in range(BANDS)])).alias("band", "value"))
    blocks = bands.groupBy("value").agg(F.count("*").alias("n")).where("n > 1") \
        .select("value", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    bands.join(blocks, "value").write.parquet(f"{folder}/bands")
    shared = spark.read.parquet(f"{folder}/bands")
    own, other = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.col("other")
    side = F.when(own == other, 0).when(own < other, 1).otherwise(2)
    met = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "band", side.alias("side"), F.xxhash64("value", F.least(own, other), F.greatest(own, other)).alias("block"))
    wanted = texts.select("key", "text").join(shared.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    meetings = met.join(different.select("key", "hashes").join(wanted, "key"), "key").repartition("block").sortWithinPartitions("block")
    linked(meetings, threshold).write.parquet(f"{folder}/linked")
    similar = spark.read.parquet(f"{folder}/linked")
    similar.where("a <> b").select("a", "b").distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = classes_of(links, f"{folder}/classes")
    members = sketches.select("key", "same").join(first.withColumnRenamed("key", "first"), "same")
    return members.join(found.withColumnRenamed("key", "first"), "first", "left") \
        .select("key", "first", F.coalesce("class", "first").alias("class")).distinct(), \
        similar.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n_links"))


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, n_links, n_class`` of every row of ``documents``.

    ``class_id`` is the smallest doc_id of a class, ``n_class`` its number of rows.  ``n_links`` is the
    number of different texts that are similar to a row's text; copies of one text count once.  Texts without
    words are alone in their class.
    """
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    found, degree = link_texts(rows.select("key", "text"), threshold)
    placed = rows.drop("text").join(found.join(degree, "first", "left").drop("first"), "key", "left") \
        .withColumn("class", F.coalesce("class", "key"))
    totals = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_class"))
    return placed.join(totals, "class").select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_class")


def keep_one(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class of near duplicates, the one with the smallest doc_id; texts without words all stay."""
    name = free_name(documents, "key")
    keyed = documents.withColumn(name, F.xxhash64("doc_id", "text"))
    found, _ = link_texts(keyed.select(F.col(name).alias("key"), "text"), threshold)
    placed = keyed.select("doc_id", F.col(name).alias("key")).join(found, "key")
    kept = placed.groupBy("class").agg(F.min(F.struct("doc_id", "key")).alias("k")).select(F.col("k.key").alias(name))
    worded = found.select(F.col("key").alias(name))
    one = keyed.join(kept, name, "left_semi").dropDuplicates([name])
    return one.unionByName(keyed.join(worded, name, "left_anti")).select(*own_columns(documents))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
