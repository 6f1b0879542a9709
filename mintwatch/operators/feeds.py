"""Typed rows from landed API responses, and their cleaning into table rows.

All parsing is ``from_json`` with a declared schema inside the JVM. A body
that is not JSON of the feed's shape yields no rows here; the rejects for it
come from :func:`mintwatch.sources.landing.rejects`.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.columns import empty_to_null, iso_instant, zero_to_null
from mintwatch.schemas import CATALOG_FEED_ORDER
from mintwatch.session import stored
from mintwatch.sources import landing

SALE_TYPE = "buyNow"


def _records(raw: DataFrame, feed: str, keep: list[str]) -> DataFrame:
    return landing.explode_records(landing.parsed_array_feed(raw, feed), keep)


def _object(raw: DataFrame, feed: str) -> DataFrame:
    return landing.parsed_object_feed(raw, feed).where(F.col("record").isNotNull())


def whole_number(text: F.Column) -> F.Column:
    """Text of digits only, as a bigint; anything else (or overflow) is NULL."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


# ---- readers: one typed row per landed record ---------------------------------------------

def read_collections(raw: DataFrame) -> DataFrame:
    r = _records(raw, "collections", ["run_id", "request_seq", "page_offset"])
    return r.select("run_id", "request_seq", "page_offset", "position", "rec.symbol", "rec.name",
                    "rec.description", "rec.image", "rec.twitter", "rec.discord", "rec.website",
                    "rec.categories")


def read_launchpad(raw: DataFrame) -> DataFrame:
    r = _records(raw, "launchpad", ["run_id", "request_seq"])
    return r.select("run_id", "request_seq", "position", "rec.symbol", "rec.name",
                    "rec.description", "rec.featured", "rec.image", "rec.price", "rec.size",
                    F.col("rec.launchDatetime").alias("launch_datetime"))


def read_drops(raw: DataFrame) -> DataFrame:
    r = _records(raw, "drops", ["run_id", "request_seq"])
    return r.select("run_id", "request_seq", "position", "rec.name", "rec.symbol",
                    "rec.description", F.col("rec.links.twitter").alias("twitter"),
                    F.col("rec.links.discord").alias("discord"),
                    F.col("rec.links.website").alias("website"),
                    F.col("rec.assets.profileImage").alias("profile_image"),
                    F.col("rec.launchDate").alias("launch_date"),
                    F.col("rec.isMeLaunchPad").alias("is_me_launchpad"), "rec.upvote")


def read_market_stats(raw: DataFrame) -> DataFrame:
    r = _object(raw, "market")
    return r.select("run_id", "request_seq", "request_key", "fetched_at", "record.symbol",
                    F.col("record.floorPrice").alias("floor_price"),
                    F.col("record.listedCount").alias("listed_count"),
                    F.col("record.avgPrice24hr").alias("avg_price_24hr"),
                    F.col("record.volumeAll").alias("volume_all"))


def read_discord_invites(raw: DataFrame) -> DataFrame:
    r = _object(raw, "discord")
    return r.select("run_id", "request_seq", "request_key", "fetched_at", "record.code",
                    F.col("record.guild").isNotNull().alias("has_guild"),
                    whole_number(F.col("record.guild.id")).alias("guild_id"),
                    F.col("record.guild.name").alias("guild_name"),
                    F.col("record.guild.verification_level").alias("verification_level"),
                    F.col("record.guild.premium_subscription_count")
                    .alias("premium_subscription_count"),
                    F.col("record.guild.features").alias("features"),
                    "record.approximate_member_count", "record.approximate_presence_count")


def twitter_first_profiles(raw: DataFrame) -> DataFrame:
    """First profile of every ok, non-empty profile array, with its envelope."""
    resp = landing.parsed_array_feed(raw, "twitter")
    return (resp.where(F.size("records") > 0)
            .select("run_id", "request_seq", "request_key", "fetched_at",
                    F.col("records")[0].alias("p")))


def read_twitter_profiles(raw: DataFrame) -> DataFrame:
    return twitter_first_profiles(raw).select(
        "run_id", "request_seq", "request_key", "fetched_at", F.col("p.id").alias("remote_id"),
        "p.screen_name", "p.name", "p.protected", "p.age_gated", "p.followers_count",
        "p.formatted_followers_count")


def activity_fields() -> list:
    """Activity record fields under their table names."""
    return [
        "rec.signature", "rec.type", "rec.source", F.col("rec.tokenMint").alias("token_mint"),
        "rec.collection", "rec.slot", F.col("rec.blockTime").alias("blocktime"), "rec.buyer",
        F.col("rec.buyerReferral").alias("buyer_referral"), "rec.seller",
        F.col("rec.sellerReferral").alias("seller_referral"), "rec.price"]


def read_activities(raw: DataFrame) -> DataFrame:
    r = _records(raw, "activity", ["run_id", "request_seq", "request_key", "page_offset"])
    return r.select("run_id", "request_seq", "request_key", "page_offset", "position",
                    *activity_fields())


# ---- paged feeds -------------------------------------------------------------------------

def assemble_collection_pages(raw: DataFrame) -> DataFrame:
    pages = landing.collection_pages(raw)
    r = pages.select("run_id", "page_offset", "first_index",
                     F.posexplode("records").alias("position", "rec"))
    return r.select("run_id", (F.col("first_index") + F.col("position")).alias("record_index"),
                    "page_offset", "rec.symbol", "rec.name")


def assemble_activity_pages(raw: DataFrame) -> DataFrame:
    pages = landing.activity_pages(raw)
    r = pages.select("run_id", "request_key", "page_offset", "first_index",
                     F.posexplode("records").alias("position", "rec"))
    return r.select("run_id", "request_key",
                    (F.col("first_index") + F.col("position")).alias("record_index"),
                    "page_offset", "rec.signature", "rec.type")


# ---- cleaning into catalog, account and sales rows ---------------------------------------

def normalize_drops(raw: DataFrame) -> DataFrame:
    r = _records(raw, "drops", ["run_id", "request_seq"])
    return r.select("run_id", "request_seq", "position", F.col("rec.symbol").alias("nft_symbol"),
                    "rec.name", "rec.description",
                    F.col("rec.assets.profileImage").alias("image"),
                    empty_to_null(F.col("rec.links.twitter")).alias("twitter"),
                    empty_to_null(F.col("rec.links.discord")).alias("discord"),
                    iso_instant(F.col("rec.launchDate")).alias("mint_date"))


def normalize_launchpad(raw: DataFrame) -> DataFrame:
    r = _records(raw, "launchpad", ["run_id", "request_seq"])
    return r.select("run_id", "request_seq", "position", F.col("rec.symbol").alias("nft_symbol"),
                    "rec.name", "rec.description", "rec.image",
                    F.col("rec.size").alias("mint_size"), F.col("rec.price").alias("mint_price"),
                    iso_instant(F.col("rec.launchDatetime")).alias("mint_date"))


def normalize_collections(raw: DataFrame) -> DataFrame:
    r = _records(raw, "collections", ["run_id", "request_seq"])
    return r.select("run_id", "request_seq", "position", F.col("rec.symbol").alias("nft_symbol"),
                    "rec.name", "rec.description", "rec.image",
                    empty_to_null(F.col("rec.twitter")).alias("twitter"),
                    empty_to_null(F.col("rec.discord")).alias("discord"))


def parse_launch_dates(raw: DataFrame) -> DataFrame:
    lp = _records(raw, "launchpad", ["feed", "run_id", "request_seq"]).select(
        "feed", "run_id", "request_seq", "position",
        F.col("rec.launchDatetime").alias("date_text"))
    dr = _records(raw, "drops", ["feed", "run_id", "request_seq"]).select(
        "feed", "run_id", "request_seq", "position", F.col("rec.launchDate").alias("date_text"))
    both = lp.unionByName(dr)
    return both.withColumn("mint_date", iso_instant(F.col("date_text")))


def flatten_discord(raw: DataFrame) -> DataFrame:
    r = _object(raw, "discord").where(F.col("record.guild").isNotNull())
    g = "record.guild."
    return r.select(
        F.col("request_key").alias("nft_symbol"), F.col("record.type").alias("discord_type"),
        iso_instant(F.col("record.expires_at")).alias("expires_at"),
        whole_number(F.col(g + "id")).alias("guild_id"),
        *[F.col(g + c).alias(c) for c in ("name", "splash", "banner", "description", "icon",
                                          "verification_level", "vanity_url_code", "nsfw",
                                          "nsfw_level")],
        "record.approximate_member_count", "record.approximate_presence_count",
        F.col(g + "premium_subscription_count").alias("premium_subscription_count"),
        "fetched_at", "request_seq", "run_id")


def clean_sale_records(records: DataFrame) -> DataFrame:
    """Instant-buy records as sales rows: empty wallets become NULL, zero price stays."""
    return (records.where(F.col("type") == F.lit(SALE_TYPE))
            .withColumnRenamed("collection", "nft_symbol")
            .withColumn("buyer", empty_to_null(F.col("buyer")))
            .withColumn("buyer_referral", empty_to_null(F.col("buyer_referral")))
            .withColumn("seller", empty_to_null(F.col("seller")))
            .withColumn("seller_referral", empty_to_null(F.col("seller_referral"))))


def normalize_sales(raw: DataFrame) -> DataFrame:
    r = read_activities(raw)
    return clean_sale_records(r).select(
        "run_id", "request_key", "request_seq", "page_offset", "position", "signature", "type",
        "source", "token_mint", "nft_symbol", "slot", "blocktime", "buyer", "buyer_referral",
        "seller", "seller_referral", "price")


# ---- catalog batch ------------------------------------------------------------------------

CATALOG_FIELDS = ["nft_symbol", "name", "description", "image", "twitter", "discord",
                  "mint_size", "mint_price", "mint_date"]


def catalog_records(raw: DataFrame) -> DataFrame:
    """Catalog rows of one landing from drops, launchpad and assembled collection pages.

    Adds ``feed``, ``feed_rank`` (merge precedence of the feed), the
    response coordinates and ``position``.
    """
    drops = normalize_drops(raw).select(
        F.lit("drops").alias("feed"), "run_id", "request_seq", F.lit(0).alias("page_offset"),
        "position", "nft_symbol", "name", "description", "image", "twitter", "discord",
        F.lit(None).cast("bigint").alias("mint_size"),
        F.lit(None).cast("decimal(28,9)").alias("mint_price"), "mint_date")
    lp = normalize_launchpad(raw).select(
        F.lit("launchpad").alias("feed"), "run_id", "request_seq", F.lit(0).alias("page_offset"),
        "position", "nft_symbol", "name", "description", "image",
        F.lit(None).cast("string").alias("twitter"), F.lit(None).cast("string").alias("discord"),
        "mint_size", "mint_price", "mint_date")
    pages = landing.collection_pages(raw)
    col = pages.select("run_id", "request_seq", "page_offset",
                       F.posexplode("records").alias("position", "rec")).select(
        F.lit("collections").alias("feed"), "run_id", "request_seq", "page_offset", "position",
        F.col("rec.symbol").alias("nft_symbol"), "rec.name", "rec.description", "rec.image",
        empty_to_null(F.col("rec.twitter")).alias("twitter"),
        empty_to_null(F.col("rec.discord")).alias("discord"),
        F.lit(None).cast("bigint").alias("mint_size"),
        F.lit(None).cast("decimal(28,9)").alias("mint_price"),
        F.lit(None).cast("timestamp").alias("mint_date"))
    rank = F.when(F.col("feed") == CATALOG_FEED_ORDER[0], 0).when(
        F.col("feed") == CATALOG_FEED_ORDER[1], 1).otherwise(2)
    return drops.unionByName(lp).unionByName(col).withColumn("feed_rank", rank)


def sequence_numbers(df: DataFrame, group_order: list[str], within_order: list,
                     name: str, start: int | F.Column = 0) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start``) in a total order, without a global sort.

    Rows are ranked inside their group (a response: a few hundred rows). Groups
    lie in blocks by their order, one for each partition, and are summed up
    inside their block; the driver adds up the blocks' totals only.
    """
    w_in = Window.partitionBy(*group_order).orderBy(*within_order)
    ranked = df.withColumn("_rn", F.row_number().over(w_in))
    sizes = df.groupBy(*group_order).agg(F.count(F.lit(1)).alias("_n"))
    blocks = stored(sizes.repartitionByRange(*group_order)
                    .withColumn("_block", F.spark_partition_id()), "numbering")
    totals = dict(blocks.groupBy("_block").agg(F.sum("_n")).collect())
    before = list(accumulate((totals.get(b, 0) for b in range(max(totals, default=0))), initial=0))
    earlier = Window.partitionBy("_block").orderBy(*group_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select(*group_order, (
        F.element_at(F.lit(before), F.col("_block") + 1)
        + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_off"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (ranked.join(offsets, group_order)
            .withColumn(name, (start_col + F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_off"))


def union_catalog_feeds(raw: DataFrame) -> DataFrame:
    recs = catalog_records(raw)
    numbered = sequence_numbers(recs, ["run_id", "feed_rank", "request_seq"], ["position"],
                                "precedence")
    return numbered.select("feed", "precedence", *CATALOG_FIELDS)


# ---- landing-level reports -----------------------------------------------------------------

def landing_health(raw: DataFrame) -> DataFrame:
    """Per feed and run: rows, responses, redeliveries, failures and records."""
    per_row = raw.groupBy("feed", "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))
    resp = landing.responses(raw, ["collections", "launchpad", "drops", "market", "discord",
                                   "twitter", "activity"])
    is_obj_feed = F.col("feed").isin("market", "discord")
    shape_ok = F.when(is_obj_feed, landing.is_json_object(F.col("body"))).otherwise(
        landing.is_json_array(F.col("body")))
    n = F.when(is_obj_feed, F.lit(1)).otherwise(F.json_array_length("body"))
    per_resp = resp.select(
        "feed", "run_id",
        (~F.col("ok")).alias("failed"),
        (F.col("ok") & ~shape_ok).alias("unparsable"),
        (F.col("ok") & shape_ok & ~is_obj_feed & (n == 0)).alias("empty"),
        F.when(F.col("ok") & shape_ok, n).alias("n"))
    agg = per_resp.groupBy("feed", "run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("failed"), 1)).alias("failed"),
        F.count(F.when(F.col("unparsable"), 1)).alias("unparsable"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"))
    return per_row.join(agg, ["feed", "run_id"], "left").select(
        "feed", "run_id", "rows", "responses",
        (F.col("rows") - F.col("responses")).alias("redelivered"), "failed", "unparsable",
        "empty", "records", "first_fetch", "last_fetch")


def conflicting_sale_keys(activity: DataFrame, raw: DataFrame) -> DataFrame:
    """Signatures attributed to two or more collections by the log and the landing.

    Landed rows are counted as they landed, redeliveries included. Rows are
    first reduced to distinct (signature, symbol), so the per-signature
    arrays hold distinct symbols only.
    """
    logged = activity.where(F.col("type") == F.lit(SALE_TYPE)).select(
        "signature", F.col("nft_symbol").alias("sym"), F.lit(1).alias("is_stored"),
        F.lit(0).alias("seen"))
    arr = F.from_json("body", landing._array_schema("activity"))
    landed_rows = raw.where((F.col("feed") == F.lit("activity")) & F.col("ok")
                            & landing.is_json_array(F.col("body")))
    landed = (landed_rows.select(F.explode(arr).alias("rec"))
              .where(F.col("rec.type") == F.lit(SALE_TYPE))
              .select(F.col("rec.signature").alias("signature"),
                      F.col("rec.collection").alias("sym"), F.lit(0).alias("is_stored"),
                      F.lit(1).alias("seen")))
    both = logged.unionByName(landed).where(F.col("signature").isNotNull())
    per_sym = both.groupBy("signature", "sym").agg(F.max("is_stored").alias("is_stored"),
                                                   F.sum("seen").alias("seen"))
    agg = per_sym.groupBy("signature").agg(
        F.array_sort(F.collect_list("sym")).alias("symbols"),
        F.max(F.when(F.col("is_stored") == 1, F.col("sym"))).alias("stored_symbol"),
        F.sum("seen").cast("bigint").alias("sightings"))
    return agg.where(F.size("symbols") >= 2).select("signature", "symbols", "stored_symbol",
                                                    "sightings")


def match_twitter_accounts(raw: DataFrame, twitter: DataFrame) -> DataFrame:
    """Marks each landed profile known when an account has its symbol or platform id."""
    prof = twitter_first_profiles(raw).select(
        "run_id", "request_seq", F.col("request_key").alias("nft_symbol"),
        F.col("p.id").alias("remote_id"))
    by_sym = twitter.where(F.col("nft_symbol").isNotNull()).select("nft_symbol").distinct() \
        .withColumn("by_symbol", F.lit(True))
    by_rid = twitter.where(F.col("remote_id").isNotNull()).select("remote_id").distinct() \
        .withColumn("by_remote_id", F.lit(True))
    j = prof.join(by_sym, "nft_symbol", "left").join(by_rid, "remote_id", "left")
    return j.select("run_id", "request_seq", "nft_symbol", "remote_id",
                    F.coalesce("by_symbol", F.lit(False)).alias("by_symbol"),
                    F.coalesce("by_remote_id", F.lit(False)).alias("by_remote_id"),
                    (F.coalesce("by_symbol", F.lit(False))
                     | F.coalesce("by_remote_id", F.lit(False))).alias("known"))


def resolve_account_ids(raw: DataFrame, discord: DataFrame) -> DataFrame:
    """Account id of each landed invite's collection; unresolved if 0 or 2+ match."""
    inv = _object(raw, "discord").where(F.col("record.guild").isNotNull()).select(
        "run_id", "request_seq", F.col("request_key").alias("nft_symbol"))
    lookup = discord.where(F.col("nft_symbol").isNotNull()).groupBy("nft_symbol").agg(
        F.count(F.lit(1)).alias("matches"), F.min("discord_id").alias("_id"))
    j = inv.join(lookup, "nft_symbol", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return j.select("run_id", "request_seq", "nft_symbol", matches.alias("matches"),
                    F.when(matches == 1, F.col("_id")).alias("discord_id"),
                    (matches == 1).alias("resolved"))
