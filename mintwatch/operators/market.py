"""Market reports: the collection overview, rankings, changes and fits.

Prices in ``nft_market`` are lamports; reports divide by 10^9 into SOL as
doubles. Snapshot series are first reduced to one row per entity, so the
joins that follow see entity-sized inputs, and adaptive execution picks the
join strategy from their real sizes.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintwatch.functions.columns import (MICROS_PER_DAY, lamports_to_sol, ratio_or_null,
                                         ts_literal)
from mintwatch.operators.snapshots import latest_market, latest_snapshot
from mintwatch.session import AS_OF

OVERVIEW_COLUMNS = ["name", "twitter", "discord", "mint_size", "mint_price", "mint_date",
                    "discord_members", "discord_active", "discord_boosts", "twitter_follows",
                    "floor_price", "listed_count", "avg_24h_price", "total_volume", "listed_pct"]


def collection_overview(nfts: DataFrame, market: DataFrame, discord_links: DataFrame,
                        discord_stats: DataFrame, twitter_links: DataFrame,
                        twitter_stats: DataFrame) -> DataFrame:
    """Each collection with its latest market, Discord and Twitter snapshots.

    A collection needs a latest market row with a volume (an older row never
    stands in). Each Discord link and each Twitter link multiplies the row;
    a collection without links keeps one row with NULL social counts.
    """
    m = latest_market(market).where(F.col("total_volume").isNotNull()).select(
        "nft_symbol", "floor_price", "listed_count", "average_24h_price", "total_volume")
    ds = latest_snapshot(discord_stats, "discord_id").select(
        "discord_id",
        F.col("approximate_member_count").alias("discord_members"),
        F.col("approximate_presence_count").alias("discord_active"),
        F.col("premium_subscription_count").alias("discord_boosts"))
    ts = latest_snapshot(twitter_stats, "twitter_id").select(
        "twitter_id", F.col("followers_count").alias("twitter_follows"))
    catalog = nfts.where(F.col("nft_symbol").isNotNull()).select(
        "nft_symbol", "name", "twitter", "discord", "mint_size", "mint_price", "mint_date")
    dl = discord_links.select("nft_symbol", "discord_id").join(ds, "discord_id", "left")
    tl = twitter_links.select("nft_symbol", "twitter_id").join(ts, "twitter_id", "left")
    joined = (catalog.join(m, "nft_symbol", "inner")
              .join(dl, "nft_symbol", "left")
              .join(tl, "nft_symbol", "left"))
    return joined.select(
        "name", "twitter", "discord", "mint_size", "mint_price", "mint_date",
        "discord_members", "discord_active", "discord_boosts", "twitter_follows",
        lamports_to_sol(F.col("floor_price")).alias("floor_price"),
        "listed_count",
        lamports_to_sol(F.col("average_24h_price")).alias("avg_24h_price"),
        lamports_to_sol(F.col("total_volume")).alias("total_volume"),
        ratio_or_null(F.col("listed_count"), F.col("mint_size")).alias("listed_pct"))


def scaled_market_history(market: DataFrame, nfts: DataFrame) -> DataFrame:
    """Every market snapshot in SOL with the listed share of the mint size."""
    sizes = nfts.where(F.col("nft_symbol").isNotNull()).select("nft_symbol", "mint_size")
    rows = market.where(F.col("nft_symbol").isNotNull())
    return rows.join(sizes, "nft_symbol", "left").select(
        "ingest_seq", "nft_symbol", "created_at",
        lamports_to_sol(F.col("floor_price")).alias("floor_sol"),
        lamports_to_sol(F.col("average_24h_price")).alias("avg_24h_sol"),
        lamports_to_sol(F.col("total_volume")).alias("volume_sol"),
        "listed_count",
        ratio_or_null(F.col("listed_count"), F.col("mint_size")).alias("listed_pct"))


def top_volume_collections(market: DataFrame, nfts: DataFrame, k: int = 100) -> DataFrame:
    """The k collections with the largest volume in their latest snapshot.

    ``orderBy().limit(k)`` plans as a per-partition top-k plus a merge, so
    only k rows per task cross the network.
    """
    top = (latest_market(market).where(F.col("total_volume").isNotNull())
           .select("nft_symbol", "total_volume", "floor_price")
           .orderBy(F.col("total_volume").desc(), F.col("nft_symbol").asc()).limit(k))
    names = nfts.where(F.col("nft_symbol").isNotNull()).select("nft_symbol", "name")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_volume").desc(), F.col("nft_symbol").asc())).cast("int"))
    return ranked.join(names, "nft_symbol", "left").select(
        "rank", "nft_symbol", "name",
        lamports_to_sol(F.col("total_volume")).alias("volume_sol"),
        lamports_to_sol(F.col("floor_price")).alias("floor_sol"))


def market_change_24h(market: DataFrame) -> DataFrame:
    """Newest snapshot against the newest one at least 24 hours older."""
    rows = market.where(F.col("nft_symbol").isNotNull() & F.col("created_at").isNotNull()).select(
        "nft_symbol", "floor_price", "total_volume", "created_at", "ingest_seq")
    newest = latest_snapshot(rows, "nft_symbol")
    last = newest.select("nft_symbol", F.col("created_at").alias("last_at"),
                         F.col("floor_price").alias("l_floor"),
                         F.col("total_volume").alias("l_volume"))
    base_cand = rows.join(last.select("nft_symbol", "last_at"), "nft_symbol").where(
        F.col("created_at") <= F.col("last_at") - F.expr("INTERVAL 24 HOURS"))
    base = latest_snapshot(base_cand, "nft_symbol").select(
        "nft_symbol", F.col("created_at").alias("base_at"),
        F.col("floor_price").alias("b_floor"), F.col("total_volume").alias("b_volume"))
    j = last.join(base, "nft_symbol", "left")
    return j.select(
        "nft_symbol", "last_at", "base_at",
        (F.col("l_floor").cast("double") / F.nullif(F.col("b_floor"), F.lit(0)).cast("double")
         - F.lit(1.0)).alias("floor_change"),
        lamports_to_sol(F.col("l_volume") - F.col("b_volume")).alias("volume_added_sol"))


def floor_price_trend(market: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Least-squares slope of floor price (SOL) against days, per collection.

    Uses ``covar_pop / var_pop``, which Spark accumulates with stable
    single-pass updates that merge across partitions.
    """
    end = ts_literal(as_of)
    start_us = int(as_of.timestamp() * 1_000_000) - days * MICROS_PER_DAY
    pts = (market.where(F.col("nft_symbol").isNotNull() & F.col("floor_price").isNotNull()
                        & F.col("created_at").isNotNull()
                        & (F.col("created_at") > F.timestamp_micros(F.lit(start_us)))
                        & (F.col("created_at") <= end))
           .select("nft_symbol", "created_at", "ingest_seq",
                   ((F.unix_micros("created_at") - F.unix_micros(end)).cast("double")
                    / F.lit(float(MICROS_PER_DAY))).alias("x"),
                   lamports_to_sol(F.col("floor_price")).alias("y")))
    agg = pts.groupBy("nft_symbol").agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.min_by("y", F.struct(F.col("created_at"), (-F.col("ingest_seq")))).alias("first_floor"),
        F.max_by("y", F.struct("created_at", "ingest_seq")).alias("last_floor"))
    return agg.where(F.col("vx") > 0).select(
        "nft_symbol", "points", (F.col("cxy") / F.col("vx")).alias("slope_per_day"),
        "first_floor", "last_floor")


def social_floor_samples(nfts: DataFrame, market: DataFrame, discord_links: DataFrame,
                         discord_stats: DataFrame, twitter_links: DataFrame,
                         twitter_stats: DataFrame) -> DataFrame:
    """Per catalog symbol: ln floor, ln(1 + members), ln(1 + followers)."""
    floor = latest_market(market).select(
        "nft_symbol", lamports_to_sol(F.col("floor_price")).alias("floor"))
    members = (discord_links.join(
        latest_snapshot(discord_stats, "discord_id").select("discord_id",
                                                            "approximate_member_count"),
        "discord_id").groupBy("nft_symbol")
        .agg(F.max("approximate_member_count").alias("members")))
    followers = (twitter_links.join(
        latest_snapshot(twitter_stats, "twitter_id").select("twitter_id", "followers_count"),
        "twitter_id").groupBy("nft_symbol").agg(F.max("followers_count").alias("followers")))
    symbols = nfts.where(F.col("nft_symbol").isNotNull()).select("nft_symbol").distinct()
    s = (symbols.join(floor, "nft_symbol").join(members, "nft_symbol")
         .join(followers, "nft_symbol")
         .where((F.col("floor") > 0) & F.col("members").isNotNull()
                & F.col("followers").isNotNull()))
    return s.select("nft_symbol", F.log(F.col("floor")).alias("y"),
                    F.log1p(F.col("members").cast("double")).alias("u"),
                    F.log1p(F.col("followers").cast("double")).alias("v"))


def fit_two_regressors(spark: SparkSession, samples: DataFrame) -> DataFrame:
    """OLS of y on u and v with an intercept, from one distributed aggregate.

    The moments come back as a single row; the 2x2 solve is constant size.
    Returns no rows when the system is singular.
    """
    m = samples.agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("u").alias("mu"),
        F.avg("v").alias("mv"), F.var_pop("u").alias("suu"), F.var_pop("v").alias("svv"),
        F.covar_pop("u", "v").alias("suv"), F.covar_pop("u", "y").alias("suy"),
        F.covar_pop("v", "y").alias("svy")).first()
    schema = "term string, coefficient double, samples bigint"
    n = m["n"] or 0
    if n < 3 or m["suu"] is None:
        return spark.createDataFrame([], schema)
    suu, svv, suv = m["suu"], m["svv"], m["suv"]
    det = suu * svv - suv * suv
    scale = max(abs(suu * svv), 1e-300)
    if not math.isfinite(det) or det <= 1e-12 * scale:
        return spark.createDataFrame([], schema)
    b1 = (m["suy"] * svv - m["svy"] * suv) / det
    b2 = (m["svy"] * suu - m["suy"] * suv) / det
    b0 = m["my"] - b1 * m["mu"] - b2 * m["mv"]
    return spark.createDataFrame(
        [("intercept", float(b0), n), ("log_members", float(b1), n),
         ("log_followers", float(b2), n)], schema)


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
   ORDER BY created_at DESC NULLS FIRST, ingest_seq DESC) AS rn FROM {table}) WHERE rn = 1)"""

COLLECTION_OVERVIEW_SQL = f"""
WITH m AS {_LATEST.format(key="nft_symbol", table="nft_market")},
d AS {_LATEST.format(key="discord_id", table="discord_stats")},
t AS {_LATEST.format(key="twitter_id", table="twitter_stats")}
SELECT n.name, n.twitter, n.discord, n.mint_size, n.mint_price, n.mint_date,
       d.approximate_member_count AS discord_members,
       d.approximate_presence_count AS discord_active,
       d.premium_subscription_count AS discord_boosts, t.followers_count AS twitter_follows,
       m.floor_price::DOUBLE / 1e9 AS floor_price, m.listed_count,
       m.average_24h_price::DOUBLE / 1e9 AS avg_24h_price,
       m.total_volume::DOUBLE / 1e9 AS total_volume,
       CASE WHEN m.listed_count = 0 OR n.mint_size = 0 THEN NULL
            ELSE m.listed_count::DOUBLE / n.mint_size END AS listed_pct
FROM nfts n JOIN m ON m.nft_symbol = n.nft_symbol
LEFT JOIN discord_nfts dn ON dn.nft_symbol = n.nft_symbol
LEFT JOIN d ON d.discord_id = dn.discord_id
LEFT JOIN twitter_nfts tn ON tn.nft_symbol = n.nft_symbol
LEFT JOIN t ON t.twitter_id = tn.twitter_id
WHERE m.total_volume IS NOT NULL
"""

SCALED_MARKET_HISTORY_SQL = """
SELECT m.ingest_seq, m.nft_symbol, m.created_at, m.floor_price::DOUBLE / 1e9 AS floor_sol,
       m.average_24h_price::DOUBLE / 1e9 AS avg_24h_sol, m.total_volume::DOUBLE / 1e9 AS volume_sol,
       m.listed_count,
       CASE WHEN m.listed_count = 0 OR n.mint_size = 0 THEN NULL
            ELSE m.listed_count::DOUBLE / n.mint_size END AS listed_pct
FROM nft_market m LEFT JOIN nfts n ON n.nft_symbol = m.nft_symbol
WHERE m.nft_symbol IS NOT NULL
"""

TOP_VOLUME_COLLECTIONS_SQL = f"""
WITH m AS {_LATEST.format(key="nft_symbol", table="nft_market")},
r AS (SELECT nft_symbol, total_volume, floor_price,
        row_number() OVER (ORDER BY total_volume DESC, nft_symbol) AS rank
      FROM m WHERE nft_symbol IS NOT NULL AND total_volume IS NOT NULL)
SELECT r.rank::INTEGER AS rank, r.nft_symbol, n.name, r.total_volume::DOUBLE / 1e9 AS volume_sol,
       r.floor_price::DOUBLE / 1e9 AS floor_sol
FROM r LEFT JOIN nfts n ON n.nft_symbol = r.nft_symbol WHERE r.rank <= 100
"""

MARKET_CHANGE_24H_SQL = """
WITH r AS (SELECT * FROM nft_market WHERE nft_symbol IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nft_symbol
        ORDER BY created_at DESC, ingest_seq DESC) AS rn FROM r) WHERE rn = 1),
b AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.nft_symbol
        ORDER BY r.created_at DESC, r.ingest_seq DESC) AS rn
      FROM r JOIN l ON r.nft_symbol = l.nft_symbol
      WHERE r.created_at <= l.created_at - INTERVAL 24 HOURS) WHERE rn = 1)
SELECT l.nft_symbol, l.created_at AS last_at, b.created_at AS base_at,
       l.floor_price::DOUBLE / NULLIF(b.floor_price, 0)::DOUBLE - 1 AS floor_change,
       (l.total_volume - b.total_volume)::DOUBLE / 1e9 AS volume_added_sol
FROM l LEFT JOIN b ON l.nft_symbol = b.nft_symbol
"""

FLOOR_PRICE_TREND_SQL = """
WITH p AS (SELECT nft_symbol, created_at, ingest_seq,
             (epoch_us(created_at) - 1706659200000000)::DOUBLE / 86400000000 AS x,
             floor_price::DOUBLE / 1e9 AS y
           FROM nft_market
           WHERE nft_symbol IS NOT NULL AND floor_price IS NOT NULL
             AND epoch_us(created_at) > 1706659200000000 - 7 * 86400000000
             AND epoch_us(created_at) <= 1706659200000000)
SELECT nft_symbol, count(*) AS points, regr_slope(y, x) AS slope_per_day,
       arg_min(y, (created_at, -ingest_seq)) AS first_floor,
       arg_max(y, (created_at, ingest_seq)) AS last_floor
FROM p GROUP BY nft_symbol HAVING count(DISTINCT x) >= 2
"""
