"""Reports over the sales log (``nft_activity``).

A completed sale is a stored row with type exactly ``buyNow`` and both a
buyer and a seller. Time filters compare the raw ``blocktime`` (epoch
seconds) with a literal so the predicate reaches the Parquet scan.
Every aggregation here is decomposable: Spark pre-aggregates map-side, so a
collection or wallet holding a third of the log still shuffles one partial
row per map task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.columns import epoch_seconds, utc_day_of_epoch, utc_hour_of_epoch
from mintwatch.session import AS_OF

SALE_TYPE = "buyNow"
SALE_COLUMNS = ["activity_id", "signature", "type", "nft_symbol", "blocktime", "buyer", "seller",
                "price"]


def is_sale() -> F.Column:
    return ((F.col("type") == F.lit(SALE_TYPE)) & F.col("buyer").isNotNull()
            & F.col("seller").isNotNull())


def sales(activity: DataFrame) -> DataFrame:
    """All completed sales, any time."""
    return activity.where(is_sale())


def completed_sales(activity: DataFrame, as_of: _dt.datetime = AS_OF, hours: int = 72,
                    window: str = "older") -> DataFrame:
    """Sales strictly older than ``as_of - hours`` or, for ``recent``, at or after it.

    The two windows partition the sales that have a block time.
    """
    cutoff = epoch_seconds(as_of) - hours * 3600
    if window == "older":
        when = F.col("blocktime") < F.lit(cutoff)
    elif window == "recent":
        when = F.col("blocktime") >= F.lit(cutoff)
    else:
        raise ValueError("window must be 'older' or 'recent'")
    return activity.where(is_sale() & F.col("blocktime").isNotNull() & when).select(*SALE_COLUMNS)


def sales_by_collection(activity: DataFrame, as_of: _dt.datetime = AS_OF, hours: int = 72,
                        window: str = "older") -> DataFrame:
    """Sales count and mean price per collection in one window, ranked.

    The mean is an exact decimal sum divided by the count of prices.
    """
    s = completed_sales(activity, as_of, hours, window)
    agg = s.groupBy("nft_symbol").agg(
        F.count(F.lit(1)).alias("total_72h_sales"),
        F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    return (agg.select("nft_symbol", "total_72h_sales",
                       (F.col("_sum").cast("double") / F.nullif(F.col("_n"), F.lit(0)))
                       .alias("avg_price"))
            .orderBy(F.col("total_72h_sales").desc(), F.col("nft_symbol").asc()))


def daily_sales(activity: DataFrame) -> DataFrame:
    """Sales, volume, mean price and distinct buyers per collection and UTC day.

    Distinct buyers come from a first aggregation on (symbol, day, buyer),
    whose partial counts then roll up, so no group's buyers are ever
    gathered into one task.
    """
    s = (sales(activity).where(F.col("blocktime").isNotNull())
         .withColumn("day", utc_day_of_epoch(F.col("blocktime"))))
    per_buyer = s.groupBy("nft_symbol", "day", "buyer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("v"), F.count("price").alias("np"))
    agg = per_buyer.groupBy("nft_symbol", "day").agg(
        F.sum("n").alias("sales"), F.sum("v").alias("_v"), F.sum("np").alias("_np"),
        F.count(F.lit(1)).alias("buyers"))
    return agg.select(
        "nft_symbol", "day", F.col("sales").cast("bigint").alias("sales"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("decimal(38,9)").alias("volume"),
        (F.col("_v").cast("double") / F.nullif(F.col("_np"), F.lit(0))).alias("avg_price"),
        F.col("buyers").cast("bigint").alias("buyers"))


def wallet_activity(activity: DataFrame) -> DataFrame:
    """Per wallet: buys, sells, amounts, distinct collections, block range.

    Each sale yields one row per role; rows are first reduced per
    (wallet, symbol), then per wallet, which also gives the distinct
    collection count without a separate distinct pass.
    """
    s = sales(activity).select("nft_symbol", "buyer", "seller", "price", "blocktime")
    as_buyer = s.select(F.col("buyer").alias("wallet"), "nft_symbol", "price", "blocktime",
                        F.lit(1).alias("is_buy"))
    as_seller = s.select(F.col("seller").alias("wallet"), "nft_symbol", "price", "blocktime",
                         F.lit(0).alias("is_buy"))
    roles = as_buyer.unionByName(as_seller)
    buy = F.col("is_buy") == 1
    per_sym = roles.groupBy("wallet", "nft_symbol").agg(
        F.sum(F.when(buy, 1).otherwise(0)).alias("buys"),
        F.sum(F.when(buy, 0).otherwise(1)).alias("sells"),
        F.sum(F.when(buy, F.col("price"))).alias("spent"),
        F.sum(F.when(~buy, F.col("price"))).alias("received"),
        F.min("blocktime").alias("first_block"), F.max("blocktime").alias("last_block"))
    agg = per_sym.groupBy("wallet").agg(
        F.sum("buys").alias("buys"), F.sum("sells").alias("sells"),
        F.sum("spent").alias("spent"), F.sum("received").alias("received"),
        F.count("nft_symbol").alias("collections"),
        F.min("first_block").alias("first_block"), F.max("last_block").alias("last_block"))
    return agg.select(
        "wallet", F.col("buys").cast("bigint").alias("buys"),
        F.col("sells").cast("bigint").alias("sells"),
        F.coalesce(F.col("spent"), F.lit(0)).cast("decimal(38,9)").alias("spent"),
        F.coalesce(F.col("received"), F.lit(0)).cast("decimal(38,9)").alias("received"),
        F.col("collections").cast("bigint").alias("collections"),
        "first_block", "last_block")


def activity_type_mix(activity: DataFrame) -> DataFrame:
    """Events per collection and type with each type's share of the collection."""
    per_type = activity.groupBy("nft_symbol", "type").agg(F.count(F.lit(1)).alias("events"))
    totals = per_type.groupBy("nft_symbol").agg(F.sum("events").alias("_total"))
    return (per_type.join(totals, "nft_symbol")
            .select("nft_symbol", "type", "events",
                    (F.col("events") / F.col("_total")).cast("double").alias("share")))


def distinct_buyers(activity: DataFrame) -> DataFrame:
    """Sales, distinct buyers, distinct sellers and repeat buyers per collection."""
    s = sales(activity)
    per_buyer = s.groupBy("nft_symbol", "buyer").agg(F.count(F.lit(1)).alias("n"))
    buyers = per_buyer.groupBy("nft_symbol").agg(
        F.sum("n").alias("sales"), F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
    sellers = (s.groupBy("nft_symbol", "seller").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("nft_symbol").agg(F.count(F.lit(1)).alias("sellers")))
    return buyers.join(sellers, "nft_symbol").select(
        "nft_symbol", F.col("sales").cast("bigint").alias("sales"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("sellers").cast("bigint").alias("sellers"),
        F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"))


def approx_distinct_buyers(activity: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per collection.

    A collection's buyers are first sketched in sixteen parts, dealt by a
    hash of the buyer, and the parts' sketches are united. So the estimate
    doesn't depend on how the log is partitioned, and no task sees all buyers
    of a busy collection. The relative standard error is about 0.8%.
    """
    part = F.pmod(F.xxhash64("buyer"), F.lit(16))
    parts = sales(activity).groupBy("nft_symbol", part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("buyer", precision).alias("sketch"))
    return parts.groupBy("nft_symbol").agg(
        F.sum("n").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_buyers"))


def approx_sale_price_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna estimates of the median and 90th-percentile price.

    ``percentile_approx`` returns an actual value of the group whose rank is
    within ``1/accuracy`` of the sales count of the exact rank.
    """
    s = sales(activity).where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy)
    agg = s.groupBy("nft_symbol").agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
    return agg.select("nft_symbol", "sales", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def buyer_concentration(activity: DataFrame, top: int = 10) -> DataFrame:
    """Share of each collection's completed sales bought by its busiest buyers.

    A high share flags collections whose volume comes from a few wallets.
    Buyers are ranked by purchases, ties by wallet text. Purchases are first
    counted per (collection, buyer), and the top-``top`` rank keeps only that
    many rows per collection per map task before the shuffle, so a
    collection with a third of all sales costs no more than any other.
    """
    per_buyer = sales(activity).groupBy("nft_symbol", "buyer").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("nft_symbol").orderBy(F.col("n").desc(), F.col("buyer").asc())
    top_rows = (per_buyer.withColumn("_rk", F.row_number().over(w))
                .where(F.col("_rk") <= top)
                .groupBy("nft_symbol").agg(F.sum("n").alias("top_buyer_sales")))
    totals = per_buyer.groupBy("nft_symbol").agg(F.sum("n").alias("sales"),
                                                 F.count(F.lit(1)).alias("buyers"))
    return totals.join(top_rows, "nft_symbol").select(
        "nft_symbol", F.col("sales").cast("bigint").alias("sales"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("top_buyer_sales").cast("bigint").alias("top_buyer_sales"),
        (F.col("top_buyer_sales") / F.col("sales")).cast("double").alias("top_share"))


def hourly_sales(activity: DataFrame) -> DataFrame:
    """Sales count and volume per collection and UTC hour of the block."""
    s = (sales(activity).where(F.col("blocktime").isNotNull())
         .withColumn("hour_start", utc_hour_of_epoch(F.col("blocktime"))))
    agg = s.groupBy("nft_symbol", "hour_start").agg(F.count(F.lit(1)).alias("sales"),
                                                    F.sum("price").alias("_v"))
    return agg.select("nft_symbol", "hour_start", "sales",
                      F.coalesce(F.col("_v"), F.lit(0)).cast("decimal(38,9)").alias("volume"))


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.

_SALE = "type = 'buyNow' AND buyer IS NOT NULL AND seller IS NOT NULL"
_CUTOFF_72H = "1706659200 - 72 * 3600"

COMPLETED_SALES_SQL = f"""
SELECT activity_id, signature, type, nft_symbol, blocktime, buyer, seller, price
FROM nft_activity WHERE {_SALE} AND blocktime IS NOT NULL AND blocktime < {_CUTOFF_72H}
"""

SALES_BY_COLLECTION_SQL = f"""
SELECT nft_symbol, count(*) AS total_72h_sales,
       sum(price)::DOUBLE / NULLIF(count(price), 0) AS avg_price
FROM nft_activity WHERE {_SALE} AND blocktime IS NOT NULL AND blocktime < {_CUTOFF_72H}
GROUP BY nft_symbol ORDER BY total_72h_sales DESC, nft_symbol
"""

SALES_BY_COLLECTION_RECENT_SQL = SALES_BY_COLLECTION_SQL.replace(
    f"blocktime < {_CUTOFF_72H}", f"blocktime >= {_CUTOFF_72H}")

DAILY_SALES_SQL = f"""
SELECT nft_symbol, DATE '1970-01-01' + CAST(floor(blocktime / 86400) AS INTEGER) AS day,
       count(*) AS sales, coalesce(sum(price), 0)::DECIMAL(38, 9) AS volume,
       sum(price)::DOUBLE / NULLIF(count(price), 0) AS avg_price,
       count(DISTINCT buyer) AS buyers
FROM nft_activity WHERE {_SALE} AND blocktime IS NOT NULL GROUP BY ALL
"""

WALLET_ACTIVITY_SQL = f"""
WITH s AS (SELECT * FROM nft_activity WHERE {_SALE}),
r AS (SELECT buyer AS wallet, nft_symbol, price, blocktime, 1 AS b FROM s
      UNION ALL SELECT seller, nft_symbol, price, blocktime, 0 FROM s)
SELECT wallet, sum(b) AS buys, sum(1 - b) AS sells,
       coalesce(sum(CASE WHEN b = 1 THEN price END), 0)::DECIMAL(38, 9) AS spent,
       coalesce(sum(CASE WHEN b = 0 THEN price END), 0)::DECIMAL(38, 9) AS received,
       count(DISTINCT nft_symbol) AS collections, min(blocktime) AS first_block,
       max(blocktime) AS last_block
FROM r GROUP BY wallet
"""

ACTIVITY_TYPE_MIX_SQL = """
SELECT nft_symbol, type, count(*) AS events,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY nft_symbol) AS share
FROM nft_activity GROUP BY nft_symbol, type
"""

BUYER_CONCENTRATION_SQL = f"""
WITH b AS (SELECT nft_symbol, buyer, count(*) AS n FROM nft_activity WHERE {_SALE}
           GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY nft_symbol ORDER BY n DESC, buyer) AS rk
      FROM b)
SELECT nft_symbol, sum(n) AS sales, count(*) AS buyers,
       sum(n) FILTER (WHERE rk <= 10) AS top_buyer_sales,
       (sum(n) FILTER (WHERE rk <= 10))::DOUBLE / sum(n) AS top_share
FROM r GROUP BY nft_symbol
"""

DISTINCT_BUYERS_SQL = f"""
WITH s AS (SELECT * FROM nft_activity WHERE {_SALE}),
rb AS (SELECT nft_symbol, count(*) AS repeat_buyers FROM
        (SELECT nft_symbol, buyer FROM s GROUP BY ALL HAVING count(*) >= 2) GROUP BY nft_symbol)
SELECT s.nft_symbol, count(*) AS sales, count(DISTINCT buyer) AS buyers,
       count(DISTINCT seller) AS sellers, coalesce(any_value(rb.repeat_buyers), 0) AS repeat_buyers
FROM s LEFT JOIN rb ON s.nft_symbol = rb.nft_symbol GROUP BY s.nft_symbol
"""
