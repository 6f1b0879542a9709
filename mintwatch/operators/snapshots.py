"""Snapshot series: newest and oldest row per entity, daily series, growth.

A NULL ``created_at`` counts as the newest poll (and so the latest row) and
sorts last when looking for the oldest. Remaining ties go to ``ingest_seq``,
the arrival order, so the choice is always deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.columns import lamports_to_sol, utc_day


def _pick_one(df: DataFrame, key: str | list[str], order) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    # row_number() = 1 lets Catalyst insert a partial WindowGroupLimit before
    # the shuffle, so hot entities are cut down map-side.
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def latest_snapshot(df: DataFrame, key: str | list[str], time_col: str = "created_at",
                    seq_col: str = "ingest_seq") -> DataFrame:
    """The whole newest row per key; NULL time wins, then greatest sequence."""
    return _pick_one(df, key, [F.col(time_col).desc_nulls_first(), F.col(seq_col).desc()])


def earliest_snapshot(df: DataFrame, key: str | list[str], time_col: str = "created_at",
                      seq_col: str = "ingest_seq") -> DataFrame:
    """The whole oldest row per key; NULL time only if all are NULL."""
    return _pick_one(df, key, [F.col(time_col).asc_nulls_last(), F.col(seq_col).asc()])


def latest_market(market: DataFrame) -> DataFrame:
    """Newest market snapshot per non-NULL symbol, all columns unchanged."""
    return latest_snapshot(market.where(F.col("nft_symbol").isNotNull()), "nft_symbol")


def daily_floor_series(market: DataFrame) -> DataFrame:
    """One row per symbol and UTC day from the day's last snapshot, in SOL."""
    rows = (market.where(F.col("nft_symbol").isNotNull() & F.col("created_at").isNotNull())
            .withColumn("day", utc_day(F.col("created_at"))))
    key = ["nft_symbol", "day"]
    last = F.max_by(F.struct("floor_price", "average_24h_price", "total_volume", "listed_count"),
                    F.struct("created_at", "ingest_seq"))
    agg = rows.groupBy(*key).agg(last.alias("l"), F.count(F.lit(1)).alias("snapshots"))
    return agg.select(
        "nft_symbol", "day",
        lamports_to_sol(F.col("l.floor_price")).alias("floor_sol"),
        lamports_to_sol(F.col("l.average_24h_price")).alias("avg_24h_sol"),
        lamports_to_sol(F.col("l.total_volume")).alias("volume_sol"),
        F.col("l.listed_count").alias("listed_count"),
        "snapshots")


def growth(stats: DataFrame, key: str, value: str, first_name: str, last_name: str) -> DataFrame:
    """Change of ``value`` between each entity's earliest and latest rows.

    One aggregation with two ordered picks: ``max_by``/``min_by`` over a
    struct whose first field encodes the NULL-time rule, so the partial
    aggregation runs map-side and one shuffle suffices.
    """
    newest_key = F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at"),
                          F.col("ingest_seq"))
    oldest_key = F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at"),
                          F.col("ingest_seq"))
    picked = F.struct(F.col("created_at").alias("t"), F.col(value).alias("v"))
    agg = stats.groupBy(key).agg(F.min_by(picked, oldest_key).alias("f"),
                                 F.max_by(picked, newest_key).alias("l"))
    return agg.select(
        key,
        F.col("f.t").alias("first_at"), F.col("l.t").alias("last_at"),
        F.col(f"f.v").alias(first_name), F.col("l.v").alias(last_name),
        (F.col("l.v") - F.col("f.v")).alias("change"))


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.

def _latest_sql(table: str, key: str, newest: bool) -> str:
    order = ("created_at DESC NULLS FIRST, ingest_seq DESC" if newest
             else "created_at ASC NULLS LAST, ingest_seq ASC")
    where = f"WHERE {key} IS NOT NULL" if table == "nft_market" else ""
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS rn FROM {table} {where}) WHERE rn = 1")


LATEST_MARKET_SQL = _latest_sql("nft_market", "nft_symbol", True)
LATEST_DISCORD_STATS_SQL = _latest_sql("discord_stats", "discord_id", True)
LATEST_TWITTER_STATS_SQL = _latest_sql("twitter_stats", "twitter_id", True)
EARLIEST_DISCORD_STATS_SQL = _latest_sql("discord_stats", "discord_id", False)
EARLIEST_TWITTER_STATS_SQL = _latest_sql("twitter_stats", "twitter_id", False)

DAILY_FLOOR_SERIES_SQL = """
WITH r AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS day
  FROM nft_market WHERE nft_symbol IS NOT NULL AND created_at IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY nft_symbol, day
        ORDER BY created_at DESC, ingest_seq DESC) AS rn,
      count(*) OVER (PARTITION BY nft_symbol, day) AS snapshots FROM r)
SELECT nft_symbol, day, floor_price::DOUBLE / 1e9 AS floor_sol,
       average_24h_price::DOUBLE / 1e9 AS avg_24h_sol, total_volume::DOUBLE / 1e9 AS volume_sol,
       listed_count, snapshots
FROM k WHERE rn = 1
"""


def _growth_sql(table: str, key: str, value: str, first: str, last: str) -> str:
    return f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
             ORDER BY created_at ASC NULLS LAST, ingest_seq ASC) AS rn FROM {table}) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
             ORDER BY created_at DESC NULLS FIRST, ingest_seq DESC) AS rn FROM {table}) WHERE rn = 1)
SELECT f.{key}, f.created_at AS first_at, l.created_at AS last_at, f.{value} AS {first},
       l.{value} AS {last}, l.{value} - f.{value} AS change
FROM f JOIN l ON f.{key} = l.{key}
"""


DISCORD_GROWTH_SQL = _growth_sql("discord_stats", "discord_id", "approximate_member_count",
                                 "first_members", "last_members")
TWITTER_GROWTH_SQL = _growth_sql("twitter_stats", "twitter_id", "followers_count",
                                 "first_followers", "last_followers")
