"""Shards that all have the mixture of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.llm.ranking import slices_for, unit_interval, with_rank
from mintwatch.session import stored


def interleaved_shards(rows: DataFrame, shards: int, stratum: str, identity: list[str],
                       seed: int = 17) -> DataFrame:
    """Deals rows into shards by proportional stratified interleaving.

    Rows of each stratum are shuffled by a seeded hash of their ``identity``
    columns and get the fraction of the stratum that lies before them. Sorted
    by that fraction, every stretch of the corpus has the mixture of the
    whole, so cutting it into equal stretches gives shards that differ by one
    row at most and hold each stratum in proportion.

    Returns all columns with ``shard`` (from 0) and ``slot``, the row's place
    in its shard (from 0, without gaps); columns of those names are replaced.
    A NULL stratum is a stratum of its own. Repeated rows are dealt like any
    others. With fewer rows than shards, some shards stay empty; an empty
    table gives no rows. Pass narrow rows: all columns are shuffled.
    """
    packed = stored(rows.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), *identity).alias("drawn")), "shard-rows")
    total = packed.count()
    slices = F.lit(slices_for(total))
    drawn = packed.withColumn("position", unit_interval(F.col("drawn")))
    ranked = with_rank(drawn, ["stratum"], "position", ["drawn"], "rank", slices)
    sizes = packed.groupBy("stratum").agg(F.count(F.lit(1)).alias("size"))
    spread = ranked.join(sizes, "stratum").select(
        "row", "stratum", "drawn", ((F.col("rank") - 0.5) / F.col("size")).alias("fraction"))
    placed = with_rank(spread.withColumn("all", F.lit(0)), ["all"], "fraction",
                       ["stratum", "drawn"], "place", slices)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return (placed.withColumn("shard", F.expr(f"(place - 1) * {shards} div {max(total, 1)}"))
            .withColumn("first", F.expr(f"(shard * {total} + {shards - 1}) div {shards}"))
            .select(*kept, F.col("shard").cast("int").alias("shard"),
                    (F.col("place") - 1 - F.col("first")).alias("slot")))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Writes one folder per shard, each file in slot order."""
    (dealt.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
