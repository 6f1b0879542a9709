"""Streaming jobs over landed responses and the sales log.

Sources are Parquet file streams with declared schemas; every query is
checkpointed in the shared folder, so a restart resumes from the last
committed micro-batch. Sinks are written per micro-batch id with overwrite,
so a replayed batch replaces its own output instead of doubling it. No
watermark is used: late rows are valid here and must never be dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mintwatch.functions.columns import empty_to_null
from mintwatch.operators import merge, sales
from mintwatch.schemas import TABLES, column_names
from mintwatch.session import scratch_path
from mintwatch.sources import landing
from mintwatch.sources.files import exists, file_stream, run_available
from mintwatch.sources.tables import read_table

MARKET_COLUMNS = column_names("nft_market")


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


# ---- market snapshots -------------------------------------------------------------------------

def market_snapshot_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Append market snapshots as landed files arrive; final view equals the batch job.

    Each micro-batch notes the responses that it has, usable or not, and
    appends the rows of the usable ones. A response that an earlier batch had
    is skipped unless this copy was fetched earlier. The view keeps the rows of
    each response's earliest copy, so a good copy doesn't replace an earlier
    failed one.
    """
    root = out_dir or scratch_path(spark, "market-stream")
    sink, rejects = os.path.join(root, "rows"), os.path.join(root, "rejects")
    seen_path = os.path.join(root, "responses")
    nfts = read_table(spark, data_dir, "nfts")
    stream = file_stream(spark, data_dir, "api_responses").where(F.col("feed") == "market")
    # Declared, since a batch that died while writing leaves a folder without files.
    stored_rows = StructType([*TABLES["nft_market"].fields, StructField("run_id", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        resp = _not_seen(spark, landing.responses(batch, "market"), seen_path, batch_id)
        rows, rej = merge.market_snapshot_rows(resp, nfts)
        rows.write.mode("overwrite").parquet(_batch_path(sink, batch_id))
        rej.write.mode("overwrite").parquet(_batch_path(rejects, batch_id))

    run_available(stream.writeStream.foreachBatch(apply), os.path.join(root, "_checkpoint"))
    if not exists(spark, sink):
        return spark.createDataFrame([], TABLES["nft_market"])
    earliest = _earliest(spark, seen_path).select(
        "run_id", F.col("request_seq").alias("ingest_seq"), F.col("fetched_at").alias("created_at"))
    return spark.read.schema(stored_rows).parquet(sink).join(
        earliest, ["run_id", "ingest_seq", "created_at"]).select(*MARKET_COLUMNS)


_SEEN = "run_id long, request_seq long, fetched_at timestamp, batch_id long"


def _earliest(spark: SparkSession, seen_path: str, other_than: int = -1) -> DataFrame:
    """When each response was first fetched, by the batches other than one."""
    return (spark.read.schema(_SEEN).parquet(seen_path).where(F.col("batch_id") != other_than)
            .groupBy("run_id", "request_seq").agg(F.min("fetched_at").alias("fetched_at")))


def _not_seen(spark: SparkSession, resp: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The responses that no other batch had as early, which are noted for this batch."""
    if exists(spark, seen_path):
        seen = _earliest(spark, seen_path, batch_id).withColumnRenamed("fetched_at", "_seen")
        resp = (resp.join(seen, ["run_id", "request_seq"], "left")
                .where(F.col("_seen").isNull() | (F.col("fetched_at") < F.col("_seen")))
                .drop("_seen"))
    resp.select("run_id", "request_seq", "fetched_at").write.mode("overwrite").parquet(
        _batch_path(seen_path, batch_id))
    return resp


# ---- first-seen sales log -----------------------------------------------------------------------

def activity_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Deduplicate landed sale records by signature into a first-seen log.

    Each micro-batch writes mergeable partial aggregates per signature and
    response (first record and count) plus the response keys it consumed. A
    response that an earlier batch had is skipped unless this copy was fetched
    earlier. The view merges the partials of each response's earliest copy, so
    the result doesn't depend on the order in which files arrive, and state
    survives restarts in the written tables.
    """
    root = out_dir or scratch_path(spark, "activity-stream")
    partials = os.path.join(root, "partials")
    seen_path = os.path.join(root, "responses")
    stream = file_stream(spark, data_dir, "api_responses").where(F.col("feed") == "activity")

    def apply(batch: DataFrame, batch_id: int) -> None:
        resp = _not_seen(spark, landing.responses(batch, "activity"), seen_path, batch_id)
        recs = landing.explode_records(landing.with_array_records(resp, "activity"),
                                       ["run_id", "request_seq", "fetched_at"])
        recs = recs.where((F.col("rec.type") == "buyNow") & F.col("rec.signature").isNotNull())
        first = F.min_by(
            F.struct(F.col("rec.collection").alias("nft_symbol"),
                     F.col("rec.blockTime").alias("blocktime"),
                     empty_to_null(F.col("rec.buyer")).alias("buyer"),
                     empty_to_null(F.col("rec.seller")).alias("seller"),
                     F.col("rec.price").alias("price"),
                     F.col("fetched_at").alias("o_fetched"), F.col("request_seq").alias("o_seq"),
                     F.col("position").alias("o_pos")),
            F.struct("fetched_at", "request_seq", "position"))
        part = recs.groupBy(F.col("rec.signature").alias("signature"), "run_id", "request_seq",
                            "fetched_at").agg(first.alias("first"),
                                              F.count(F.lit(1)).alias("sightings"))
        part.write.mode("overwrite").parquet(_batch_path(partials, batch_id))

    run_available(stream.writeStream.foreachBatch(apply), os.path.join(root, "_checkpoint"))
    schema = ("signature string, nft_symbol string, blocktime bigint, buyer string, "
              "seller string, price decimal(28,9), first_seen timestamp, last_seen timestamp, "
              "sightings bigint")
    if not exists(spark, partials):
        return spark.createDataFrame([], schema)
    p = spark.read.parquet(partials).join(_earliest(spark, seen_path),
                                          ["run_id", "request_seq", "fetched_at"])
    merged = p.groupBy("signature").agg(
        F.min_by("first", F.struct("first.o_fetched", "first.o_seq", "first.o_pos"))
        .alias("first"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.sum("sightings").cast("bigint").alias("sightings"))
    return merged.select("signature", "first.nft_symbol", "first.blocktime", "first.buyer",
                         "first.seller", "first.price", "first_seen", "last_seen", "sightings")


# ---- hourly sales -------------------------------------------------------------------------------

def hourly_sales_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Per-collection hourly sales kept up to date as the log grows.

    A native streaming aggregation (state in the checkpoint) emits changed
    groups in update mode; each micro-batch writes them under its batch
    id, and the view takes each group's latest version.
    """
    root = out_dir or scratch_path(spark, "hourly-stream")
    sink = os.path.join(root, "updates")
    log = file_stream(spark, data_dir, "nft_activity")
    counts = sales.hourly_sales(log)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    run_available(counts.writeStream.outputMode("update").foreachBatch(apply),
         os.path.join(root, "_checkpoint"))
    schema = "nft_symbol string, hour_start timestamp, sales bigint, volume decimal(38,9)"
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    u = spark.read.parquet(sink)
    latest = u.groupBy("nft_symbol", "hour_start").agg(
        F.max_by(F.struct("sales", "volume"), F.col("batch_id")).alias("v"))
    return latest.select("nft_symbol", "hour_start", F.col("v.sales").cast("bigint").alias("sales"),
                         F.col("v.volume").cast("decimal(38,9)").alias("volume"))
