"""Daily figures per collection: listings against sales, and a panel without gaps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.columns import (lamports_to_sol, ratio_or_null, utc_day,
                                         utc_day_of_epoch)
from mintwatch.operators.sales import sales

LAST_DAY = _dt.date(2024, 1, 30)


def _last_of_day(series: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``values`` of each entity's last snapshot on each UTC day that has one."""
    dated = series.where(F.col(key).isNotNull() & F.col("created_at").isNotNull())
    last = F.max_by(F.struct(*values), F.struct("created_at", "ingest_seq"))
    return dated.groupBy(key, utc_day(F.col("created_at")).alias("day")).agg(last.alias("last"))


def _every_day(series: DataFrame, key: str, values: list[str], last_day: _dt.date) -> DataFrame:
    """``values`` of the latest snapshot on every day, from an entity's first one on.

    Each day's last row is repeated until the day before the next one, so the
    window holds a row for each day of an entity, not its whole series.
    """
    end = F.lit(last_day)
    following = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    days = _last_of_day(series, key, values).where(F.col("day") <= end).withColumn(
        "until", F.coalesce(F.date_sub(following, 1), end))
    return days.select(key, F.explode(F.sequence("day", "until")).alias("day"), "last.*")


def _sales_of_day(activity: DataFrame) -> DataFrame:
    dated = sales(activity).where(F.col("blocktime").isNotNull())
    return dated.groupBy("nft_symbol", utc_day_of_epoch(F.col("blocktime")).alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("sales_sol"))


def listing_pressure(market: DataFrame, nfts: DataFrame, activity: DataFrame) -> DataFrame:
    """Listed tokens against mint size and sales, where supply outruns demand.

    One row per collection and UTC day with a market snapshot, taken from the
    day's last one. Ratios are NULL if either side is NULL or zero.
    """
    sizes = nfts.groupBy("nft_symbol").agg(F.min_by("mint_size", "nft_id").alias("mint_size"))
    days = _last_of_day(market, "nft_symbol", ["listed_count"])
    joined = (days.join(_sales_of_day(activity), ["nft_symbol", "day"], "left")
              .join(sizes, "nft_symbol", "left"))
    listed, sold = F.col("last.listed_count"), F.coalesce("sales", F.lit(0))
    return joined.select(
        "nft_symbol", "day", listed.alias("listed_count"), "mint_size", sold.alias("sales"),
        ratio_or_null(listed, F.col("mint_size")).alias("listed_pct"),
        ratio_or_null(listed, sold).alias("listed_per_sale"))


def _audience(links: DataFrame, stats: DataFrame, key: str, count: str, name: str,
              last_day: _dt.date) -> DataFrame:
    """The largest count among a collection's linked accounts on every day."""
    daily = _every_day(stats, key, [count], last_day)
    return (links.select(key, "nft_symbol").distinct().join(daily, key)
            .groupBy("nft_symbol", "day").agg(F.max(count).alias(name)))


def collection_day_panel(market: DataFrame, activity: DataFrame, discord_links: DataFrame,
                         discord_stats: DataFrame, twitter_links: DataFrame,
                         twitter_stats: DataFrame, last_day: _dt.date = LAST_DAY) -> DataFrame:
    """Market, sales and audience figures of each collection side by side.

    One row per collection and UTC day, without gaps, from its first market
    snapshot through ``last_day``. Days without a snapshot carry the latest
    earlier one, with its NULLs; days without sales have zeros.
    """
    days = _every_day(market, "nft_symbol", ["floor_price", "total_volume", "listed_count"],
                      last_day)
    members = _audience(discord_links, discord_stats, "discord_id", "approximate_member_count",
                        "members", last_day)
    followers = _audience(twitter_links, twitter_stats, "twitter_id", "followers_count",
                          "followers", last_day)
    key = ["nft_symbol", "day"]
    joined = (days.join(_sales_of_day(activity), key, "left")
              .join(members, key, "left").join(followers, key, "left"))
    return joined.select(
        *key, lamports_to_sol(F.col("floor_price")).alias("floor_sol"),
        lamports_to_sol(F.col("total_volume")).alias("volume_sol"), "listed_count",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("sales_sol", F.lit(0)).cast("decimal(38,9)").alias("sales_sol"),
        "members", "followers")


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.

_SALES_OF_DAY = """
s AS (SELECT nft_symbol, DATE '1970-01-01' + CAST(floor(blocktime / 86400) AS INTEGER) AS day,
             count(*) AS sales, sum(price) AS sales_sol
      FROM nft_activity WHERE type = 'buyNow' AND buyer IS NOT NULL AND seller IS NOT NULL
      GROUP BY ALL)
"""

LISTING_PRESSURE_SQL = f"""
WITH {_SALES_OF_DAY},
m AS (SELECT nft_symbol, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, listed_count
      FROM nft_market WHERE nft_symbol IS NOT NULL AND created_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY nft_symbol, day
                                 ORDER BY created_at DESC, ingest_seq DESC) = 1),
n AS (SELECT nft_symbol, mint_size FROM nfts
      QUALIFY row_number() OVER (PARTITION BY nft_symbol ORDER BY nft_id) = 1)
SELECT m.nft_symbol, m.day, listed_count, mint_size, coalesce(sales, 0) AS sales,
       nullif(listed_count, 0)::DOUBLE / nullif(mint_size, 0) AS listed_pct,
       nullif(listed_count, 0)::DOUBLE / nullif(sales, 0) AS listed_per_sale
FROM m LEFT JOIN n ON m.nft_symbol = n.nft_symbol
LEFT JOIN s ON m.nft_symbol = s.nft_symbol AND m.day = s.day
"""


def _audience_sql(links: str, stats: str, key: str, count: str) -> str:
    return f"""
SELECT nft_symbol, day, max({count}) AS audience FROM (
  SELECT d.nft_symbol, d.day, l.{key}, x.{count}
  FROM d JOIN (SELECT DISTINCT {key}, nft_symbol FROM {links}) l ON l.nft_symbol = d.nft_symbol
  JOIN {stats} x ON x.{key} = l.{key} AND CAST(x.created_at AT TIME ZONE 'UTC' AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.nft_symbol, d.day, l.{key}
                             ORDER BY x.created_at DESC, x.ingest_seq DESC) = 1)
GROUP BY ALL
"""


COLLECTION_DAY_PANEL_SQL = f"""
WITH {_SALES_OF_DAY},
m AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS on_day
      FROM nft_market WHERE nft_symbol IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT nft_symbol, min(on_day) AS first_day FROM m GROUP BY nft_symbol),
d AS (SELECT nft_symbol, CAST(unnest(generate_series(first_day::TIMESTAMP, TIMESTAMP '2024-01-30',
                                                     INTERVAL 1 DAY)) AS DATE) AS day FROM f),
p AS (SELECT d.nft_symbol, d.day, floor_price, total_volume, listed_count
      FROM d JOIN m ON m.nft_symbol = d.nft_symbol AND m.on_day <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.nft_symbol, d.day
                                 ORDER BY created_at DESC, ingest_seq DESC) = 1),
a AS ({_audience_sql("discord_nfts", "discord_stats", "discord_id", "approximate_member_count")}),
t AS ({_audience_sql("twitter_nfts", "twitter_stats", "twitter_id", "followers_count")})
SELECT p.nft_symbol, p.day, floor_price::DOUBLE / 1e9 AS floor_sol,
       total_volume::DOUBLE / 1e9 AS volume_sol, listed_count, coalesce(sales, 0) AS sales,
       coalesce(sales_sol, 0) AS sales_sol, a.audience AS members, t.audience AS followers
FROM p LEFT JOIN s ON s.nft_symbol = p.nft_symbol AND s.day = p.day
LEFT JOIN a ON a.nft_symbol = p.nft_symbol AND a.day = p.day
LEFT JOIN t ON t.nft_symbol = p.nft_symbol AND t.day = p.day
"""
