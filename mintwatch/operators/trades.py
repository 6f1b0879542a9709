"""Single sales in context: the floor before them, resales of a token, shared buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.columns import lamports_to_sol
from mintwatch.operators.sales import sales
from mintwatch.session import stored

MICROS_PER_HOUR = 3_600_000_000
# Collections of up to so many buyers are compared by lists of their buyers.
LISTED_BUYERS = 128
_PAIR = ["symbol_a", "symbol_b", "buyers_a", "buyers_b"]


def sale_floor_ratio(activity: DataFrame, market: DataFrame) -> DataFrame:
    """Each completed sale with the floor price last seen before it.

    Sales and snapshots of a collection are ordered together within one hour,
    and each hour starts with the latest snapshot of earlier hours. So the
    sales of a busy collection are spread over as many groups as it has hours.
    Sales without a block time or an earlier snapshot stay, with NULLs.
    """
    sold = sales(activity).select("activity_id", "nft_symbol", "blocktime", "price")
    timed = sold.where(F.col("blocktime").isNotNull()).withColumn(
        "at", F.col("blocktime") * 1_000_000).withColumn("hour", _hour())
    seen = market.where(F.col("nft_symbol").isNotNull() & F.col("created_at").isNotNull()).select(
        "nft_symbol", F.unix_micros("created_at").alias("at"),
        F.struct("created_at", "ingest_seq", "floor_price").alias("seen")).withColumn(
            "hour", _hour())
    group = ["nft_symbol", "hour"]
    hours = timed.select(*group).distinct().unionByName(
        seen.groupBy(*group).agg(F.max("seen").alias("seen")), allowMissingColumns=True)
    before = Window.partitionBy("nft_symbol").orderBy("hour").rangeBetween(
        Window.unboundedPreceding, -1)
    opening = hours.select(*group, F.max("seen").over(before).alias("seen")).where(
        "seen IS NOT NULL").distinct().withColumn("at", F.unix_micros("seen.created_at"))
    events = timed.unionByName(seen.unionByName(opening), allowMissingColumns=True)
    so_far = Window.partitionBy(*group).orderBy(
        "at", F.col("seen").isNull(), "seen.ingest_seq").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("last_seen", F.last("seen", ignorenulls=True).over(so_far)).where(
        F.col("activity_id").isNotNull())
    untimed = sold.where(F.col("blocktime").isNull())
    every = placed.select(*sold.columns, "last_seen").unionByName(
        untimed, allowMissingColumns=True)
    floor = lamports_to_sol(F.col("last_seen.floor_price"))
    return every.select(
        *sold.columns, F.col("last_seen.created_at").alias("floor_at"), floor.alias("floor_sol"),
        (F.col("price").cast("double") / F.nullif(floor, F.lit(0.0))).alias("floor_ratio"))


def _hour() -> F.Column:
    return F.floor(F.col("at") / F.lit(MICROS_PER_HOUR))


def token_resales(activity: DataFrame) -> DataFrame:
    """Each sale of a token that was sold before, against the sale before it.

    ``bought_back`` tells whether the buyer had sold the token in any earlier
    sale: their first sale of it is found by aggregation, so no list of former
    sellers is kept.
    """
    sold = sales(activity).where(
        F.col("token_mint").isNotNull() & F.col("blocktime").isNotNull()).select(
            "activity_id", "token_mint", "nft_symbol", "buyer", "seller", "price", "blocktime")
    moment = F.struct("blocktime", "activity_id")
    first_sold = sold.groupBy("token_mint", F.col("seller").alias("buyer")).agg(
        F.min(moment).alias("first_sold"))
    previous = F.lag(F.struct("activity_id", "price", "blocktime")).over(
        Window.partitionBy("token_mint").orderBy("blocktime", "activity_id"))
    resold = sold.withColumn("prev", previous).where(F.col("prev").isNotNull())
    return resold.join(first_sold, ["token_mint", "buyer"], "left").select(
        "activity_id", "token_mint", "nft_symbol",
        F.col("prev.activity_id").alias("prev_activity_id"),
        (F.col("blocktime") - F.col("prev.blocktime")).alias("held_seconds"),
        F.col("prev.price").alias("prev_price"), "price",
        (F.col("price") - F.col("prev.price")).cast("decimal(38,9)").alias("gain"),
        F.coalesce(F.col("first_sold") < moment, F.lit(False)).alias("bought_back"))


def shared_audiences(activity: DataFrame, min_buyers: int = 5,
                     listed: int = LISTED_BUYERS) -> DataFrame:
    """Pairs of collections where half of all buyers of either bought both.

    Such a pair shares a wallet among the rarer half of each one's buyers,
    rarest first by the number of collections a wallet bought. Only those
    halves are joined, so wallets that buy everything bring no pairs together.
    Collections of up to ``listed`` buyers carry the list of them into that
    join, which decides on each pair at once. Pairs with a larger collection
    are first found and then counted.
    """
    bought = sales(activity).where("nft_symbol IS NOT NULL").select(
        "nft_symbol", "buyer").distinct()
    sizes = bought.groupBy("nft_symbol").agg(F.count(F.lit(1)).alias("buyers")).where(
        F.col("buyers") >= min_buyers)
    audience = bought.join(sizes, "nft_symbol")
    # Wallets that bought one collection only match nothing. The others are numbered, rarest first.
    wallets = stored(
        audience.groupBy("buyer").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
        .orderBy("spread", "buyer").withColumn("wallet", F.monotonically_increasing_id()),
        "shared-wallets")
    members = stored(audience.join(wallets, "buyer").select(
        "nft_symbol", "buyers", "spread", "wallet"), "shared-members")
    pairs = _listed_pairs(members.where(F.col("buyers") <= listed)).unionByName(
        _counted_pairs(members.where(2 * F.col("buyers") > listed), listed))
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("shared")
    return pairs.where(2 * F.col("shared") >= either).select(
        *_PAIR, "shared", (F.col("shared") / either).alias("overlap"))


def _listed_pairs(members: DataFrame) -> DataFrame:
    """Pairs of collections with few buyers, each met at the rarest wallet they share.

    The smaller one of a pair shares two thirds of its buyers, the larger one half.
    ``marks`` has a bit for each wallet, and ``spare`` counts wallets without
    one of their own. They rule out most pairs before lists are compared.
    """
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(wallet), 64) AS int))")
    lists = members.groupBy("nft_symbol", "buyers").agg(
        F.sort_array(F.collect_list("wallet")).alias("wallets"), F.bit_or(bit).alias("marks")
    ).withColumn("spare", F.size("wallets") - F.bit_count("marks"))

    def rarest(parts: int, side: str) -> DataFrame:
        single = F.col("buyers") - F.size("wallets")
        first = F.greatest(F.floor(F.col("buyers") / parts) + 1 - single, F.lit(0)).cast("int")
        return lists.select(F.explode(F.slice("wallets", 1, first)).alias("wallet"),
                            *[F.col(c).alias(f"{c}_{side}") for c in lists.columns])

    return rarest(3, "s").join(rarest(2, "t"), "wallet").where(
        "(buyers_s < buyers_t OR buyers_s = buyers_t AND nft_symbol_s < nft_symbol_t)"
        " AND 2 * buyers_s >= buyers_t"
        " AND 3 * (bit_count(marks_s & marks_t) + least(spare_s, spare_t)) >= buyers_s + buyers_t"
        " AND 3 * size(array_intersect(wallets_s, wallets_t)) >= buyers_s + buyers_t"
        " AND array_min(array_intersect(wallets_s, wallets_t)) = wallet").select(
        F.least("nft_symbol_s", "nft_symbol_t").alias("symbol_a"),
        F.greatest("nft_symbol_s", "nft_symbol_t").alias("symbol_b"),
        F.expr("if(nft_symbol_s < nft_symbol_t, buyers_s, buyers_t)").alias("buyers_a"),
        F.expr("if(nft_symbol_s < nft_symbol_t, buyers_t, buyers_s)").alias("buyers_b"),
        F.size(F.array_intersect("wallets_s", "wallets_t")).cast("long").alias("shared"))


def _counted_pairs(members: DataFrame, listed: int) -> DataFrame:
    """Pairs with a collection of more than ``listed`` buyers.

    The half is cut by counts per rarity and hash bucket instead of a sort of
    all buyers.
    """
    rarity = ["nft_symbol", "spread", "bucket"]
    ranked = members.withColumn("bucket", F.pmod(F.xxhash64("wallet"), F.lit(1024)))
    rarer = Window.partitionBy("nft_symbol").orderBy("spread", "bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = ranked.groupBy(*rarity, "buyers").agg(F.count(F.lit(1)).alias("n"))
    single = F.col("buyers") - F.sum("n").over(Window.partitionBy("nft_symbol"))
    halves = counts.withColumn(
        "earlier", single + F.coalesce(F.sum("n").over(rarer), F.lit(0))).where(
            F.col("earlier") <= F.floor(F.col("buyers") / 2)).select(*rarity)
    rare = ranked.join(halves, rarity).select("nft_symbol", "wallet", "buyers")
    one = rare.toDF("symbol_a", "wallet", "buyers_a")
    two = rare.toDF("symbol_b", "wallet", "buyers_b")
    pairs = one.join(two, "wallet").where(
        "symbol_a < symbol_b AND 2 * least(buyers_a, buyers_b) >= greatest(buyers_a, buyers_b)"
    ).where(F.greatest("buyers_a", "buyers_b") > listed).select(*_PAIR).distinct()
    bought = members.select("nft_symbol", "wallet")
    return (pairs.join(bought.toDF("symbol_a", "wallet"), "symbol_a")
            .join(bought.toDF("symbol_b", "wallet"), ["symbol_b", "wallet"])
            .groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("shared")))


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.

_SALES = ("SELECT * FROM nft_activity"
          " WHERE type = 'buyNow' AND buyer IS NOT NULL AND seller IS NOT NULL")

SALE_FLOOR_RATIO_SQL = f"""
SELECT activity_id, s.nft_symbol, blocktime, price, created_at AS floor_at,
       floor_price::DOUBLE / 1e9 AS floor_sol,
       price::DOUBLE / nullif(floor_price::DOUBLE / 1e9, 0) AS floor_ratio
FROM (SELECT activity_id, nft_symbol, blocktime, price FROM ({_SALES})) s
LEFT JOIN (SELECT nft_symbol, created_at, ingest_seq, floor_price FROM nft_market
           WHERE created_at IS NOT NULL) m
  ON m.nft_symbol = s.nft_symbol AND epoch_us(m.created_at) <= s.blocktime * 1000000
QUALIFY row_number() OVER (PARTITION BY activity_id
                           ORDER BY created_at DESC NULLS LAST, ingest_seq DESC) = 1
"""

TOKEN_RESALES_SQL = f"""
WITH s AS ({_SALES} AND token_mint IS NOT NULL AND blocktime IS NOT NULL),
p AS (SELECT *, lag(activity_id) OVER w AS prev_activity_id, lag(price) OVER w AS prev_price,
             blocktime - lag(blocktime) OVER w AS held_seconds
      FROM s WINDOW w AS (PARTITION BY token_mint ORDER BY blocktime, activity_id))
SELECT activity_id, token_mint, nft_symbol, prev_activity_id, held_seconds, prev_price, price,
       price - prev_price AS gain,
       EXISTS (SELECT 1 FROM s WHERE s.token_mint = p.token_mint AND s.seller = p.buyer
               AND (s.blocktime < p.blocktime
                    OR s.blocktime = p.blocktime AND s.activity_id < p.activity_id)) AS bought_back
FROM p WHERE prev_activity_id IS NOT NULL
"""

SHARED_AUDIENCES_SQL = f"""
WITH b AS (SELECT DISTINCT nft_symbol, buyer FROM ({_SALES})),
n AS (SELECT nft_symbol, count(*) AS buyers FROM b GROUP BY nft_symbol HAVING count(*) >= 5),
p AS (SELECT x.nft_symbol AS symbol_a, y.nft_symbol AS symbol_b, count(*) AS shared
      FROM b x JOIN b y ON x.buyer = y.buyer AND x.nft_symbol < y.nft_symbol GROUP BY ALL)
SELECT symbol_a, symbol_b, i.buyers AS buyers_a, j.buyers AS buyers_b, shared,
       shared / (i.buyers + j.buyers - shared) AS overlap
FROM p JOIN n i ON i.nft_symbol = symbol_a JOIN n j ON j.nft_symbol = symbol_b
WHERE 2 * shared >= i.buyers + j.buyers - shared
"""
