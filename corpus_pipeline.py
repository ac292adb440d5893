"""Prepare a corpus of documents for training, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns the documents for the next
one. ``sf_dir`` holds the tables ``documents`` and ``benchmark``. The last
stage writes the token files and returns what they hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arborcast.llm import contamination, mixing, near_copies, quality, token_files
from arborcast.session import work_dir
from arborcast.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; one row per document with its place, length and checksum in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    path = token_files.write_token_files(docs, f"{work_dir(spark, 'tokens')}/ids", tokenizer)
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read again."""
    docs, path = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
