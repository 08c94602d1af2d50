"""Preparing a table of documents for model training, stage by stage.

Each stage takes all documents that the one before has kept.  It is written as Parquet
and read again before the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailgrid.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from hailgrid.session import work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a chain of classifiers, fitted on the labels, does not find toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.replace_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and the number of characters that the ids decode to."""
    definition = bpe.read_definition()
    coded = bpe.detokenize(bpe.tokenize(docs, definition), definition)
    return coded.selectExpr(*[f"`{c}`" for c in docs.columns if c not in ("token_ids", "decoded_chars")], "token_ids",
                            "length(decoded_text) AS decoded_chars")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", reject_benchmark_passages),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
