"""What each filter of a text corpus removes, in every order in which filters can be applied.

Filters overlap, so the share that one of them removes depends on those before it.  Documents are
first counted by the set of filters that they fail.  These few counts, not the documents, are then
played through all orders with higher-order functions, which gives one weighted struct for each
order and step, and added up element by element.

Everything is DataFrame functions.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The filters of :func:`text_failures`, and E: another document with a smaller id has the same text.
FILTERS = "ABCDE"
SPACES = " \t\n\x0b\x0c\r"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(docs: DataFrame) -> Column:
    """Letters of the filters that column ``text`` fails; ``words`` holds its words.

    A: fewer than 200 words; B: under half of the words are different ones; C: over 2% of the
    characters are capitals A-Z; D: it holds one of ``#$%&*|``.
    """
    text = docs["text"]
    n = F.when(F.btrim(text, F.lit(SPACES)) == "", 0).otherwise(F.size(docs["words"]))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = {
        "A": n < 200,
        "B": (n > 0) & (100 * F.size(F.array_distinct(docs["words"])) < 50 * n),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, rows, good, toxic``: documents of a source that fail exactly the filters ``failed``.

    Copies are found by the digest of their text.  They fail the same other filters, so only counts
    and the smallest id of each text are compared, and no text leaves its place.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")) \
        .withColumn("words", F.split(F.btrim("text", F.lit(SPACES)), r"[\x20\x09-\x0D]+"))
    marked = docs.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), text_failures(docs).alias("failed"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id") \
        .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    groups = marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]) \
        .groupBy("digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"), F.min(F.struct("doc_id")).alias("first"))
    # One row for each source and label of a text, however many copies there are.
    smallest = F.min("first").over(Window.partitionBy("digest"))
    groups = groups.withColumn("originals", (F.col("first") == smallest).cast("long"))
    split = groups.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))))
    return split.groupBy("part", "failed").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                               F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def play_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of :func:`failure_counts`.

    A part has at most two to the number of filters of counts, each with one struct for an order and
    step, so the arrays that meet in one task are bounded whatever the number of documents.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = F.sequence(F.lit(1), F.lit(len(filters)))

    def removed_at(order: Column) -> Column:
        """The first step whose filter is among the failed ones, or 0."""
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            (at == 0) & F.contains(F.col("failed"), F.substr(order, step, F.lit(1))), step).otherwise(at))

    def measured(x: Column, step: Column) -> Column:
        letter, at = F.substr(x["filter_order"], step, F.lit(1)), x["at"]
        here = at == step
        weights = {
            "kept": F.when((at == 0) | (at > step), F.col("rows")),
            "removed": F.when(here, F.col("rows")),
            "redundant": F.when((at > 0) & (at < step) & F.contains(F.col("failed"), letter), F.col("rows")),
            "unique_fails": F.when(F.col("failed") == letter, F.col("rows")),
            "good_lost": F.when(here, F.col("good")),
            "toxic_lost": F.when(here, F.col("toxic")),
        }
        return F.struct(x["filter_order"].alias("filter_order"), step.alias("step"), letter.alias("filter"),
                        *[F.coalesce(w, F.lit(0)).cast("long").alias(name) for name, w in weights.items()])

    def added(x: Column, y: Column) -> Column:
        return F.struct(*[x[k].alias(k) for k in ("filter_order", "step", "filter")], *[(x[k] + y[k]).alias(k) for k in MEASURES])

    played = F.transform(orders, lambda order: F.struct(order.alias("filter_order"), removed_at(order).alias("at")))
    cells = counts.select("part", F.flatten(F.transform(played, lambda x: F.transform(steps, lambda step: measured(x, step)))).alias("cells"))
    merged = cells.groupBy("part").agg(F.collect_list("cells").alias("all")).select("part", F.aggregate(
        F.slice("all", 2, F.size("all")), F.col("all")[0], lambda a, b: F.zip_with(a, b, added)).alias("cells"))
    letters = F.array(*[F.lit(letter) for letter in filters])
    totals = merged.select("part", "cells", F.map_from_arrays(letters, F.transform(letters, lambda letter: F.aggregate(
        "cells", F.lit(0).cast("long"), lambda total, x: total + F.when(x["filter"] == letter, x["removed"]).otherwise(0)))).alias("totals"))
    return totals.select("part", "totals", F.inline("cells")) \
        .select("part", "filter_order", "step", *MEASURES, F.col("totals")[F.col("filter")].alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each source of ``docs``, for all 120 orders and their steps.

    ``docs`` has ``doc_id, source, text``, ``labels`` has ``doc_id, quality, toxic``; other columns are
    ignored.  A null text counts as empty and a null source as an empty one.  Of texts that are equal,
    the one with the smallest id (null first) is the original, and of rows that repeat an id and its text one
    is.  A document is good or toxic if any of its labels says so.  Without documents there are no rows.

    Result, counts within ``part`` (the source): ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, by label), and ``shapley``, what the step's filter removes in all orders together.
    """
    return play_orders(failure_counts(docs, labels))


def document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`audit_filters` of a folder's documents and labels."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
