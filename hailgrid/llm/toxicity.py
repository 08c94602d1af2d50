"""Toxicity by a chain of classifiers.

The categories are predicted one after the other by logistic regressions on the
words and word beginnings that tell most about them.  Each model also sees the
probabilities of the categories before it.  For training, those come from models
that did not see the row (out of fold), so that later models do not trust the
earlier ones more than they deserve.

Spark counts the words and scores all texts; the models themselves are fitted on
a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.llm.columns import free_name, own_columns

LABELLED_ROWS = 8_000
TELLING_MARKS = 400
FOLDS = 3
LIMIT = 0.5
PENALTY = 0.1
BEGINNINGS = range(3, 9)
WORDS_KEPT = 300_000

letters = re.compile(r"[^\W\d_]+").findall


def word_marks(word: str) -> set[str]:
    """A word, and beginnings of three to eight letters that more letters follow, which end in ``*``."""
    return {word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))}


def marks(text: str | None) -> set[str]:
    """What the different words of a text have as marks; letter case does not count."""
    return set().union(*map(word_marks, set(letters((text or "").lower()))))


class KnownMarks(dict):
    """Maps a word to the places of its known marks; a worker keeps the words that it has met."""

    def __init__(self, places: dict[str, int]):
        super().__init__()
        self.places = places

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = tuple(self.places[m] for m in word_marks(word) if m in self.places)
        return found

    def present(self, text: str | None) -> list[int]:
        return sorted(set().union(*map(self.__getitem__, set(letters((text or "").lower())))))


@dataclass(frozen=True)
class Chain:
    """A fitted chain: known marks by place, and for each category the weights of marks, earlier results and 1."""

    places: dict[str, int]
    weights: dict[str, np.ndarray]

    def __call__(self, present: list[int]) -> list[float]:
        found: list[float] = []
        for weight in self.weights.values():
            rest = weight[len(self.places):]
            found.append(float(probability(weight[present].sum() + rest[:-1] @ np.array(found) + rest[-1])))
        return found


def probability(score):
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(inputs: np.ndarray, wanted: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with a squared penalty, by Newton's method; the last one is the constant."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.full(inputs.shape[1], PENALTY)
    penalty[-1] = 1e-6
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        said = probability(inputs @ weights)
        slope = inputs.T @ (said - wanted) + penalty * weights
        bend = (inputs * (said * (1 - said) + 1e-9)[:, None]).T @ inputs + np.diag(penalty)
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def telling_marks(rows: DataFrame, categories: Sequence[str], most: int = TELLING_MARKS) -> list[str]:
    """The marks whose presence depends most on some category, by the chi-squared statistic."""

    @F.arrow_udf("array<string>")
    def all_marks(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(marks(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    ones = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    held = rows.select(F.explode(all_marks("text")).alias("mark"), *categories) \
        .groupBy("mark").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])

    def dependence(category: str):
        total, positive = float(ones.n), float(ones[category])
        excess = F.col(category) * total - F.col("n") * positive
        return excess**2 / (F.col("n") * (total - F.col("n") + 1) * positive * (total - positive))

    score = F.greatest(*[dependence(c) for c in categories], F.lit(0.0))
    return [r.mark for r in held.where("n > 1").orderBy(score.desc(), "mark").select("mark").limit(most).collect()]


def fit_chain(texts: DataFrame, labels: DataFrame, categories: Sequence[str], most_rows: int = LABELLED_ROWS,
              folds: int = FOLDS) -> Chain | None:
    """Fit a chain for ``categories`` (0/1 columns of ``labels``) on ``doc_id, text`` joined with ``doc_id``.

    At most ``most_rows`` labelled rows are used, chosen by a hash of their id.  Rows with a null label or
    id are left out.  There is no chain (None) unless every category has both values.
    """
    chosen = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna().distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(most_rows)
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    if min(rows.agg(*[F.count_distinct(c) for c in categories]).first()) < 2:
        return None
    places = {m: k for k, m in enumerate(telling_marks(rows, categories))}

    @F.arrow_udf("array<int>")
    def known(texts: pa.Array) -> pa.Array:
        return pa.array(map(KnownMarks(places).present, texts.to_pylist()), pa.list_(pa.int32()))

    table = rows.select("doc_id", known("text").alias("present"), *categories).toPandas().sort_values(["doc_id", *categories])
    inputs = np.zeros((len(table), len(places)))
    for row, present in zip(inputs, table.present, strict=True):
        row[present] = 1
    fold = np.random.default_rng(0).permutation(len(table)) % folds
    weights = {}
    for category in categories:
        wanted = table[category].to_numpy(float)
        weights[category] = fit_logistic(inputs, wanted)
        if category != categories[-1]:
            unseen = np.zeros(len(table))
            for k in range(folds):
                own = fit_logistic(inputs[fold != k], wanted[fold != k])
                unseen[fold == k] = probability(inputs[fold == k] @ own[:-1] + own[-1])
            inputs = np.column_stack([inputs, unseen])
    return Chain(places, weights)


def score_toxicity(texts: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"),
                   out: str = "scores") -> DataFrame:
    """``texts`` with a column ``out``: a probability for each category; null without usable labels.

    The categories are predicted in the given order.  A null text is scored as an empty one; an existing
    column of that name is replaced.
    """
    chain = fit_chain(texts, labels, categories)
    if chain is None:
        return texts.withColumn(out, F.lit(None).cast("array<double>"))

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = KnownMarks(chain.places)
        for column in batches:
            yield pa.array([chain(known.present(t)) for t in column.to_pylist()], pa.list_(pa.float64()))

    return texts.withColumn(out, score("text"))


def drop_toxic(texts: DataFrame, labels: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``texts`` without those whose probability to be toxic is at least ``limit``; columns stay as they are."""
    name = free_name(texts, "scores")
    scored = score_toxicity(texts, labels, out=name)
    return scored.where(F.coalesce(F.col(name)[1] < limit, F.lit(True))).select(*own_columns(texts))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its probabilities to be of good quality and toxic, and whether it counts as toxic."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scores = F.col("scores")
    return score_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(
        "doc_id", scores[0].alias("p_quality"), scores[1].alias("p_toxic"), (scores[1] >= LIMIT).alias("toxic"))
