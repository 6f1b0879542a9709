"""Session helpers: the reporting clock and the shared working folder."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Reports are evaluated "as of" this instant unless the caller passes another.
AS_OF = _dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=_dt.timezone.utc)


def build_session(app_name: str = "mintwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; the session clock is UTC so day and hour buckets are stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, else from the folder already
    registered for checkpoints. A session with neither uses a folder inside
    its warehouse, which every executor shares too, and registers it so that
    ``DataFrame.checkpoint`` writes there as well.
    """
    context = spark.sparkContext
    folder = (spark.conf.get("spark.checkpoint.dir", None)
              or context.getConf().get("spark.checkpoint.dir", None))
    registered = context._jsc.sc().getCheckpointDir()
    if not registered.isDefined():
        folder = folder or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_working")
        context.setCheckpointDir(folder)
    return folder or registered.get()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes a DataFrame to the shared folder once and reads it back.

    What follows starts from those files: lineage is cut, nothing is computed
    twice, and a lost executor costs no more than rereading them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
