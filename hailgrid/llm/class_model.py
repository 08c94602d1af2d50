"""A class-based bigram model of word sequences, learned from a corpus and used to score texts.

Every word belongs to a class.  A text's probability is that of its sequence of
classes times that of each word within its class.  Exchange clustering finds the
classes: one word after the other moves to the class that makes the corpus most
likely.  The most frequent words move on their own; all others move together with
those that share their ending, so that each word of the corpus has a class.

Spark counts words and neighbours over all training texts.  The neighbour counts
form a table of bounded size, whatever the corpus, and only that goes to the
driver for clustering.  Word counts grow with the corpus and stay in Spark: the
most frequent words go to every task, the others are joined by word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.session import work_dir

SINGLE_WORDS = 1500
ENDINGS = 500
UNITS = 1 + SINGLE_WORDS + ENDINGS
CLASSES = 64
SWEEPS = 6
SHARED_WORDS = 1 << 17
COUNTED_AT_ONCE = 400_000
END = b"\n"
SEEN_MORE = 0.5


def text_words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, A to Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


class Units(dict):
    """Maps a word to what is clustered: itself if it is frequent, else all words with its ending."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({END: 0} | {w: i + 1 for i, w in enumerate(frequent[:SINGLE_WORDS])})

    def __missing__(self, word: bytes) -> int:
        return 1 + SINGLE_WORDS + crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each task adds up its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(text_words(text.as_py()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(texts: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often each unit follows each other unit; a text begins after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = Units(frequent)
        table = np.zeros(UNITS * UNITS, np.int32)
        for batch in batches:
            for text in batch.column(0):
                row = np.fromiter(map(units.__getitem__, [END, *text_words(text.as_py())]), np.int64)
                np.add.at(table, row[:-1] * UNITS + row[1:], 1)
        pairs = np.flatnonzero(table)
        for part in np.array_split(pairs, 1 + len(pairs) // COUNTED_AT_ONCE):
            yield pa.record_batch([pa.array(part), pa.array(table[part].astype(np.int64))], ["pair", "n"])

    rows = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(UNITS * UNITS)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(UNITS, UNITS)


def x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(follows: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit; the end (unit 0) keeps class 0 for itself."""
    units = len(follows)
    total = follows.sum(0)
    order = np.argsort(-total, kind="stable")
    order = order[order != 0]
    own = np.zeros(units, np.int64)
    own[order] = 1 + np.arange(units - 1) % (classes - 1)
    member = np.eye(classes)[own]
    between, size = member.T @ follows @ member, member.T @ total
    for _ in range(sweeps):
        moved = 0
        for unit in order[total[order] > 0]:
            was, self_pairs = own[unit], follows[unit, unit]
            after = np.bincount(own, follows[unit], classes)
            before = np.bincount(own, follows[:, unit], classes)
            after[was] -= self_pairs
            before[was] -= self_pairs
            between[was] -= after
            between[:, was] -= before
            between[was, was] -= self_pairs
            size[was] -= total[unit]
            now = x_log_x(between)
            gain_row = x_log_x(between + after) - now
            gain_column = x_log_x(between + before[:, None]) - now
            corner = between.diagonal()
            gain = gain_row.sum(1) - gain_row.diagonal() + gain_column.sum(0) - gain_column.diagonal() \
                + x_log_x(corner + after + before + self_pairs) - x_log_x(corner) \
                - 2 * (x_log_x(size + total[unit]) - x_log_x(size))
            gain[0] = -np.inf
            best = was if gain[was] >= gain.max() - 1e-9 else int(gain.argmax())
            moved += best != was
            own[unit] = best
            between[best] += after
            between[:, best] += before
            between[best, best] += self_pairs
            size[best] += total[unit]
        if not moved:
            break
    return own


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs besides the counts of rare words."""

    frequent: list[bytes]
    counts: list[int]
    unit_class: np.ndarray
    step: np.ndarray  # log10 probability of a class after another
    class_total: np.ndarray  # by class: its tokens, and SEEN_MORE for each of its words and an unseen one
    tokens: int
    words: int


def learn(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of a corpus, and its word counts as a written table."""
    spark = texts.sparkSession
    folder = work_dir(spark, "word-counts")
    count_words(texts).write.parquet(folder)
    counts = spark.read.parquet(folder)
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    frequent = top["word"].to_pylist()
    follows = count_neighbours(texts, frequent)
    own = exchange_classes(follows)
    member = np.eye(CLASSES)[own]
    between = member.T @ follows @ member
    share = (between.sum(0) + 1) / (between.sum() + CLASSES)
    step = np.log10((between + 10 * share) / (between.sum(1, keepdims=True) + 10))

    @F.arrow_udf("int")
    def class_of(words: pa.Array) -> pa.Array:
        units = Units(frequent)
        return pa.array([int(own[units[w]]) for w in words.to_pylist()], pa.int32())

    totals = np.full(CLASSES, SEEN_MORE)
    tokens = words = 0
    for row in counts.groupBy(class_of("word").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[row.c] += row.n + SEEN_MORE * row.v
        tokens, words = tokens + row.n, words + row.v
    return ClassModel(frequent, top["n"].to_pylist(), own, step, totals, tokens, words), counts


PARTS = "row long, doc_id long, held_out boolean, word binary, n long, class int, n_tokens long, n_known long, base double, own double"
ARROW = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "int": pa.int32(), "double": pa.float64()}
PART_ROWS = pa.schema([(name, ARROW[kind]) for name, kind in map(str.split, PARTS.split(", "))])


def score_texts(documents: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` of every row of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    least = math.log10(model.tokens + model.words + 1)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        units, own, step = Units(known.frequent), known.unit_class.tolist(), known.step
        class_least = np.log10(known.class_total)
        scores = {w: (math.log10(n + 1) - least, math.log10(n + SEEN_MORE) - class_least[own[units[w]]])
                  for w, n in zip(known.frequent, known.counts, strict=True)}
        row = TaskContext.get().partitionId() << 33

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PART_ROWS, strict=True)], schema=PART_ROWS)

        for batch in batches:
            found = []
            for doc_id, held_out, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row += 1
                words = text_words(text)
                classes = np.fromiter((own[units[w]] for w in words), np.int64, len(words))
                total = float(step[np.concatenate([[0], classes[:-1]]), classes].sum())
                base, seen = 0.0, 0
                for word, n in Counter(words).items():
                    if word in scores:
                        a, b = scores[word]
                        base, total, seen = base + n * a, total + n * b, seen + n
                    else:
                        found.append((row, doc_id, held_out, word, n, own[units[word]], 0, 0, 0.0, 0.0))
                # The text's own row joins no word: words hold no spaces.
                found.append((row, doc_id, held_out, b" %d" % row, 0, 0, len(words), seen, base, total))
                if len(found) > COUNTED_AT_ONCE // 4:
                    yield rows(found)
                    found = []
            if found:
                yield rows(found)

    n, c = F.col("n"), F.coalesce("c", F.lit(0))
    in_class = F.element_at(F.lit(np.log10(model.class_total).tolist()), F.col("class") + 1)
    joined = documents.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(parts, PARTS) \
        .join(counts.select("word", F.col("n").alias("c")), "word", "left")
    return joined.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.when(c > 0, n).otherwise(0) + F.col("n_known")).alias("n_known"),
        F.sum(n * (F.log10(c + 1) - least) + F.col("base")).alias("base_score"),
        F.sum(n * (F.log10(c + SEEN_MORE) - in_class) + F.col("own")).alias("score")).drop("row")


def score_corpus(documents: DataFrame, held_out) -> DataFrame:
    """Score all ``documents`` with a model of those for which ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, a row for each row.
    Scores are log10 probabilities: ``score`` by classes, ``base_score`` by single words with one added to
    each count.  A null text is an empty one, which consists of its end.  Words that training texts lack
    share the probability of one unseen word of their class.
    """
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, counts = learn(texts.where(~F.col("held_out")))
    return score_texts(texts, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them, chosen by a checksum of their id."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_corpus(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
