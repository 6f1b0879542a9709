"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with their columns; the last one returns what the token files hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.llm import decontamination, mixing, near_duplicates, queries, toxicity
from mintwatch.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that are likelier clean than toxic.

    Without a labelled document to learn from, all are kept.
    """
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return toxicity.without_toxic(docs, toxicity.trained_machine(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group, the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that hardly share a passage with the benchmark."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    found = decontamination.with_contamination(docs, benchmark)
    return found.where(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks."""
    targets = queries.mix_targets(mixing.source_sizes(docs))
    return mixing.repeated(mixing.with_copies(docs, targets, identity=["doc_id", "text"]))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes token files and returns each document's place in them."""
    return queries.write_and_read_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each over stored files."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
