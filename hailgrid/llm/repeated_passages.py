"""Removing passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

A passage counts as repeated when a window of so many consecutive words stands
anywhere else, in another document or further on in the same one.

1. Every text is cut into blocks at anchors: the word groups with the smallest
   hash in each window.  Equal passages have equal anchors.  The first place of
   each repeated block becomes its reference.
2. Each text is parsed greedily against the references: blocks that continue the
   same reference text form one factor.  All windows inside a factor are repeated,
   here and in the reference.
3. What a factor does not settle, around its borders and in the reference texts
   themselves, is compared window by window.  A repeated window outside all
   factors always finds its twin there, because references are never left out.

Blocks and windows are compared by 64-bit hashes.  Everything is joined and counted
by Spark; Python only hashes and parses one text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hailgrid.llm.columns import free_name, own_columns
from hailgrid.session import work_dir

WINDOW = 35
ANCHOR_WORDS = 8
ROWS_AT_ONCE = 200_000

BASE = np.uint64(np.random.default_rng(2).integers(1, 2**62) * 4 + 5)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Powers:
    """Powers of a number modulo 2**64, as many as were ever asked for."""

    def __init__(self, base: np.uint64):
        self.base, self.known = base, np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.known):
            steps = np.full(max(n, 2 * len(self.known)), self.base)
            steps[0] = 1
            self.known = np.cumprod(steps)
        return self.known[:n]


up, down = Powers(BASE), Powers(BASE_INVERSE)


class Words:
    """The words of a text and hashes of any run of them."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        # Words are hashed whole: no text can make sums of such hashes equal, as runs of chosen letters could.
        values = np.fromiter(map(xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up(len(values)))])

    def __len__(self) -> int:
        return len(self.words)

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the words from ``first`` up to and with ``last``, wherever they stand."""
        value = (self.sums[last + 1] - self.sums[first]) * down(int(first.max(initial=0)) + 1)[first]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0x9E3779B97F4A7C15)
        return (value ^ (value >> np.uint64(29))).view(np.int64)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each group of words, and for each window the place of its smallest one."""
        first = np.arange(len(self) - ANCHOR_WORDS + 1)
        groups = self.runs(first, first + ANCHOR_WORDS - 1)
        view = np.lib.stride_tricks.sliding_window_view(groups, window - ANCHOR_WORDS + 1)
        return groups, view.argmin(1) + np.arange(len(view))


def record(schema: str, columns: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], [field.split()[0] for field in schema.split(", ")])


BLOCKS = "key long, at long, next long, anchor long, block long"
FOUND = "key long, first long, last long, window long"


def find_blocks(texts: DataFrame, window: int) -> DataFrame:
    """The blocks of each text: where one starts, where the next one does, and hashes of its anchor and of all of it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                words = Words(text.as_py())
                if len(words) < window:
                    continue
                groups, places = words.anchors(window)
                at = np.unique(np.append(places, 0))
                following = np.append(at[1:], len(words))
                last = np.minimum(following + ANCHOR_WORDS, len(words)) - 1
                rows.append(np.stack([np.full(len(at), key.as_py()), at, following, groups[at], words.runs(at, last)]))
                held += len(at)
                if held > ROWS_AT_ONCE:
                    yield record(BLOCKS, list(np.concatenate(rows, 1)))
                    rows, held = [], 0
        if rows:
            yield record(BLOCKS, list(np.concatenate(rows, 1)))

    return texts.select("key", "text").mapInArrow(cut, BLOCKS)


def parse(words: Words, key: int, blocks: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Repeated spans (``key, first, last, 0``) and the windows to compare (``key, first, last, hash``).

    ``blocks`` has the text's repeated anchors as rows of ``at, next, reference key, reference at``.
    """
    at, following, source, place = np.unique(blocks, axis=0).T
    known = source_known(source, place, key, at)
    goes_on = np.append(False, known[1:] & known[:-1] & (at[1:] == following[:-1]) & (source[1:] == source[:-1])
                        & (place[1:] - place[:-1] == at[1:] - at[:-1]))
    first = np.flatnonzero(known & ~goes_on)
    last = np.flatnonzero(known & ~np.append(goes_on[1:], False))
    begin, end = at[first], np.minimum(following[last] + ANCHOR_WORDS, len(words))
    long = end - begin >= window
    begin, end, source, place = begin[long], end[long], source[first][long], place[first][long]
    none = np.zeros(len(begin), np.int64)
    yield np.stack([none + key, begin, end, none])
    yield np.stack([source, place, place + end - begin, none])
    _, places = words.anchors(window)
    settled = np.zeros(len(words) + 1, np.int64)
    np.add.at(settled, begin, 1)
    np.add.at(settled, end - window + 1, -1)
    open_windows = np.flatnonzero((np.cumsum(settled)[:len(places)] == 0) & np.isin(places, at))
    yield np.stack([np.full(len(open_windows), key), open_windows, open_windows + window,
                    words.runs(open_windows, open_windows + window - 1)])


def source_known(source: np.ndarray, place: np.ndarray, key: int, at: np.ndarray) -> np.ndarray:
    """Whether a block has a reference other than itself."""
    return (place >= 0) & ~((source == key) & (place == at))


def mark_repeats(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key, spans``: the word ranges of each text (``key, text``) that stand in a repeated window."""
    spark = texts.sparkSession
    folder = work_dir(spark, "passages")
    find_blocks(texts, window).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    repeated = blocks.join(blocks.groupBy("anchor").count().where("count > 1").select("anchor"), "anchor", "left_semi")
    references = repeated.groupBy("block").agg(F.min(F.struct("key", "at")).alias("r"), F.count("*").alias("n")).where("n > 1")
    parsed = repeated.join(references, "block", "left").groupBy("key").agg(F.collect_list(F.struct(
        "at", "next", F.coalesce("r.key", F.lit(0)).alias("source"), F.coalesce("r.at", F.lit(-1)).alias("place"))).alias("blocks"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[np.ndarray] = []
        for batch in batches:
            for key, text, own in zip(*batch.columns, strict=True):
                table = np.stack([c.to_numpy() for c in own.values.flatten()], 1)
                rows += parse(Words(text.as_py()), key.as_py(), table, window)
                if sum(r.shape[1] for r in rows[-300:]) > ROWS_AT_ONCE or len(rows) >= 300:
                    yield record(FOUND, list(np.concatenate(rows, 1)))
                    rows = []
        if rows:
            yield record(FOUND, list(np.concatenate(rows, 1)))

    texts.select("key", "text").join(parsed, "key").mapInArrow(find, FOUND).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    windows = found.where("window <> 0")
    twins = windows.join(windows.groupBy("window").count().where("count > 1").select("window"), "window", "left_semi")
    spans = found.where("window = 0").unionByName(twins).groupBy("key", "first").agg(F.max("last").alias("last"))
    return spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the words of repeated passages: ``text`` has the others, joined by one space.

    Adds ``n_words`` and ``n_removed``; existing columns of these names are replaced.  Words are what stands
    between ASCII white space.  All copies of a passage go, the first one too.  A null text has no words and
    becomes an empty one.  Repeated rows are copies of each other.
    """
    name, ranges, kept = (free_name(documents, n) for n in ("key", "spans", "kept"))
    texts = documents.withColumn(name, F.xxhash64("doc_id", "text"))
    spans = mark_repeats(texts.select(F.col(name).alias("key"), "text"), window).withColumnsRenamed({"key": name, "spans": ranges})

    @F.arrow_udf("text string, n_words long, n_removed long")
    def keep(column: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(column, ranges, strict=True):
            words = (text.as_py() or "").encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            if own.is_valid:
                first, last = (c.to_numpy() for c in own.values.flatten())
                np.add.at(covered, first, 1)
                np.add.at(covered, last, -1)
            kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
            rows.append((b" ".join([words[i] for i in kept]).decode(), len(words), len(words) - len(kept)))
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                           pa.array([r[2] for r in rows], pa.int64())], ["text", "n_words", "n_removed"])

    others = own_columns(documents.drop("text", "n_words", "n_removed"))
    return texts.join(spans, name, "left").select(*others, keep("text", ranges).alias(kept)) \
        .select(*others, f"{kept}.text", f"{kept}.n_words", f"{kept}.n_removed")


def kept_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of words, how many stood in repeated passages, and a digest of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
