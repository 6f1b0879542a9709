"""Typed scans and writes of the stored tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). Reads always use the declared schema, so a drifted file fails loudly
instead of changing types, and Parquet gets column pruning and pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mintwatch.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a table (or a new version of one) and return its path.

    Callers write new versions to a new root and never over the path they
    are reading, because Spark reads lazily.
    """
    path = table_path(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class Tables:
    """Lazy access to the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
