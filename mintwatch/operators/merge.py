"""Merges of landed batches into the stored tables, as set operations.

Each function is pure: current state and a batch in, new rows (and
rejects) out. Arrival order decides which record wins; it is a total order
over ``(run_id, feed precedence, request_seq, position)`` so results never
depend on partitioning. Surrogate ids continue the stored maximum.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.functions.columns import non_empty, ts_literal, zero_to_null
from mintwatch.operators import feeds
from mintwatch.schemas import TABLES, column_names
from mintwatch.session import AS_OF
from mintwatch.sources import landing

FILL_COLUMNS = ["mint_size", "mint_price", "mint_date", "twitter", "discord"]


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id (0 for an empty table): one scalar, aggregated on executors."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def number_in_order(df: DataFrame, groups: list[str], within: list[str], start: int,
                    name: str) -> DataFrame:
    """Ids start+1, start+2, ... in the order (groups, within), computed per group.

    No single task sorts all new rows, or all groups.
    """
    return feeds.sequence_numbers(df, groups, within, name, start)


def with_request_bucket(df: DataFrame, width: int = 65_536) -> DataFrame:
    """Adds ``_bucket``, consecutive ranges of ``request_seq``.

    Numbering one row per request by (run_id, _bucket) groups keeps both the
    per-group ranking and the table of group sizes bounded, whatever the
    number of requests in a run; the order is unchanged.
    """
    return df.withColumn("_bucket", F.floor(F.col("request_seq") / F.lit(width)))


# ---- collections ------------------------------------------------------------------------------

def ordered_catalog_batch(raw: DataFrame) -> DataFrame:
    """Catalog records of a landing with their merge precedence 1, 2, ..."""
    recs = feeds.catalog_records(raw)
    return feeds.sequence_numbers(recs, ["run_id", "feed_rank", "request_seq"], ["position"],
                                  "precedence")


def _catalog_anchor(batch: DataFrame, nfts: DataFrame) -> DataFrame:
    """Per incoming symbol: the stored row's name, else the first record's."""
    valid = batch.where(non_empty(F.col("nft_symbol")))
    first = valid.groupBy("nft_symbol").agg(
        F.min_by(F.struct("name", "precedence"), F.col("precedence")).alias("f"))
    stored = nfts.where(F.col("nft_symbol").isNotNull()).select(
        "nft_symbol", F.col("name").alias("stored_name"), F.lit(True).alias("is_stored"))
    return first.join(stored, "nft_symbol", "left").select(
        "nft_symbol", F.coalesce("is_stored", F.lit(False)).alias("is_stored"),
        F.when(F.col("is_stored"), F.col("stored_name")).otherwise(F.col("f.name"))
        .alias("anchor_name"),
        F.when(F.col("is_stored"), F.lit(None)).otherwise(F.col("f.precedence"))
        .alias("anchor_precedence"))


def classify_catalog_batch(batch: DataFrame, nfts: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when accepted), ``is_stored`` and ``anchor_precedence``.

    ``null_symbol``: no usable symbol. ``name_mismatch``: the name is not
    exactly the anchor's name (NULL on either side never matches). The
    record that creates a new symbol is its own anchor and is accepted.
    """
    anchors = _catalog_anchor(batch, nfts)
    j = batch.join(anchors, "nft_symbol", "left")
    same_name = F.coalesce(F.col("name") == F.col("anchor_name"), F.lit(False))
    reason = (F.when(~non_empty(F.col("nft_symbol")), F.lit("null_symbol"))
              .when(F.col("precedence") == F.col("anchor_precedence"), F.lit(None))
              .when(~same_name, F.lit("name_mismatch")))
    return j.withColumn("reason", reason)


def upsert_collections_rejects(batch: DataFrame, nfts: DataFrame) -> DataFrame:
    """Incoming catalog records the upsert refuses, with the reason."""
    c = classify_catalog_batch(batch, nfts)
    return c.where(F.col("reason").isNotNull()).select("precedence", "feed", "nft_symbol", "name",
                                                       "reason")


def merge_catalog(batch: DataFrame, nfts: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The catalog after one batch: fills on stored rows plus new symbols.

    Accepted records of a symbol fill the five mint and social columns where
    they are NULL, the earliest non-NULL value winning (stored values first).
    A new symbol is inserted from its first record with the next id.
    """
    acc = classify_catalog_batch(batch, nfts).where(F.col("reason").isNull())
    fills = acc.groupBy("nft_symbol").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("precedence"))).alias("_f_" + c)
          for c in FILL_COLUMNS],
        F.first("is_stored").alias("is_stored"),
        F.min("anchor_precedence").alias("anchor_precedence"))
    cols = column_names("nfts")
    stored_fills = fills.where(F.col("is_stored")).select(
        "nft_symbol", *[F.col("_f_" + c) for c in FILL_COLUMNS])
    updated = nfts.join(stored_fills, "nft_symbol", "left").select(
        *[F.coalesce(F.col(c), F.col("_f_" + c)).alias(c) if c in FILL_COLUMNS else F.col(c)
          for c in cols])
    first_recs = acc.where(F.col("precedence") == F.col("anchor_precedence")).select(
        "nft_symbol", "name", "description", "image", "precedence", "run_id", "feed_rank",
        "request_seq")
    new = first_recs.join(fills.where(~F.col("is_stored")).drop("is_stored"), "nft_symbol")
    new = number_in_order(new, ["run_id", "feed_rank", "request_seq"], ["precedence"],
                          max_id(nfts, "nft_id"), "nft_id")
    typed = {f.name: f.dataType for f in TABLES["nfts"].fields}
    new_rows = new.select(*[
        (F.col("_f_" + c) if c in FILL_COLUMNS
         else F.col(c) if c in ("nft_id", "nft_symbol", "name", "description", "image")
         else ts_literal(as_of) if c == "created_at"
         else F.lit(False) if c == "discord_invalid"
         else F.lit(None)).cast(typed[c]).alias(c) for c in cols])
    return updated.unionByName(new_rows)


# ---- sales log --------------------------------------------------------------------------------

SALE_ORDER = ["run_id", "request_seq", "position"]
LOG_COLUMNS = column_names("nft_activity")


def landed_sales(raw: DataFrame) -> DataFrame:
    """Sale records of assembled activity pages, cleaned, with their order."""
    pages = landing.activity_pages(raw)
    recs = pages.select("run_id", "request_key", "request_seq", "page_offset",
                        F.posexplode("records").alias("position", "rec")).select(
        "run_id", "request_key", "request_seq", "page_offset", "position",
        *feeds.activity_fields())
    return feeds.clean_sale_records(recs)


def classify_sales(sales: DataFrame, activity: DataFrame, nfts: DataFrame) -> DataFrame:
    """Adds ``outcome``: inserted, repeat, conflict or rejected.

    Invalid records are rejected before keys are claimed. A key is held by
    the stored log, else by its first accepted record; later records of the
    key repeat it with the same symbol or conflict with another.
    """
    symbols = nfts.where(F.col("nft_symbol").isNotNull()).select("nft_symbol").distinct() \
        .withColumn("_known", F.lit(True))
    s = sales.join(symbols, "nft_symbol", "left")
    bad = (F.col("signature").isNull() | F.col("nft_symbol").isNull()
           | F.col("_known").isNull())
    # Only stored keys this batch touches matter. The semi join against the
    # batch's signatures lets the (small) batch side be broadcast, so the
    # stored log is scanned but never shuffled.
    batch_keys = sales.where(F.col("signature").isNotNull()).select("signature").distinct()
    stored = (activity.where(F.col("type") == F.lit(feeds.SALE_TYPE))
              .join(batch_keys, "signature", "left_semi")
              .select("signature", F.col("nft_symbol").alias("_stored_symbol"),
                      F.lit(True).alias("_stored")))
    # The first accepted record of each key comes from an aggregation, which
    # combines map-side, and is joined back.
    order = F.struct(*SALE_ORDER)
    marked = s.withColumn("_bad", bad).withColumn("_order", order)
    firsts = (marked.where(~F.col("_bad")).groupBy("signature")
              .agg(F.min_by(F.struct(F.col("nft_symbol").alias("sym"), F.col("_order")),
                            F.col("_order")).alias("_f")))
    v = marked.join(stored, "signature", "left").join(firsts, "signature", "left")
    holder = F.when(F.col("_stored").isNotNull(), F.col("_stored_symbol")).otherwise(
        F.col("_f.sym"))
    outcome = (F.when(F.col("_bad"), F.lit("rejected"))
               .when(F.col("_stored").isNull() & (F.col("_order") == F.col("_f._order")),
                     F.lit("inserted"))
               .when(F.col("nft_symbol") == holder, F.lit("repeat"))
               .otherwise(F.lit("conflict")))
    return v.withColumn("outcome", outcome).drop("_known", "_stored_symbol", "_stored", "_f",
                                                 "_bad", "_order")


def merge_sales(classified: DataFrame, activity: DataFrame,
                as_of: _dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """New log rows and the keys seen again, from classified sale records.

    Returns ``(new_rows, resighted)``: rows to append, and
    ``(signature, type, seen_at)`` for every repeat. The log itself is not
    rewritten; ``updated_at`` is the latest sighting on read.
    """
    typed = {f.name: f.dataType for f in TABLES["nft_activity"].fields}
    ins = classified.where(F.col("outcome") == "inserted")
    ins = number_in_order(ins, ["run_id", "request_seq"], ["position"],
                          max_id(activity, "activity_id"), "activity_id")
    new_rows = ins.select(*[
        (ts_literal(as_of) if c == "created_at" else F.lit(None) if c == "updated_at"
         else F.col(c)).cast(typed[c]).alias(c) for c in LOG_COLUMNS])
    resighted = (classified.where(F.col("outcome") == "repeat")
                 .select("signature", "type").distinct()
                 .withColumn("seen_at", ts_literal(as_of)))
    return new_rows, resighted


def apply_sightings(log: DataFrame, resighted: DataFrame) -> DataFrame:
    """The log with ``updated_at`` set to the sighting of each key seen again."""
    latest = resighted.groupBy("signature", "type").agg(F.max("seen_at").alias("_seen"))
    j = log.join(latest, ["signature", "type"], "left")
    return j.select(*[F.coalesce(F.col("_seen"), F.col("updated_at")).alias(c)
                      if c == "updated_at" else F.col(c) for c in log.columns])


# ---- accounts ----------------------------------------------------------------------------------

def discord_successes(raw: DataFrame) -> DataFrame:
    """Invite responses with a guild whose id is a whole number."""
    return feeds.flatten_discord(raw).where(F.col("guild_id").isNotNull())


DISCORD_ACCOUNT_COLUMNS = column_names("discord")


def register_discord_accounts(raw: DataFrame, discord: DataFrame) -> DataFrame:
    """One new account per symbol with a success that owns no account yet."""
    ok = discord_successes(raw).where(F.col("nft_symbol").isNotNull())
    owned = discord.where(F.col("nft_symbol").isNotNull()).select("nft_symbol")
    fresh = ok.join(owned, "nft_symbol", "left_anti")
    first = fresh.groupBy("nft_symbol").agg(
        F.min_by(F.struct(*[c for c in fresh.columns if c != "nft_symbol"]),
                 F.struct("run_id", "request_seq")).alias("r"))
    flat = first.select("nft_symbol", "r.*")
    numbered = number_in_order(with_request_bucket(flat), ["run_id", "_bucket"],
                               ["request_seq"], max_id(discord, "discord_id"), "discord_id")
    return numbered.select("discord_id", "nft_symbol", F.col("discord_type").alias("type"),
                           "expires_at", "guild_id", "name", "splash", "banner", "description",
                           "icon", "verification_level", "vanity_url_code", "nsfw",
                           "nsfw_level")


def discord_failures(raw: DataFrame, discord: DataFrame) -> DataFrame:
    """Symbols whose invite request failed in any way, with a reason."""
    resp = landing.responses(raw, "discord")
    rec = F.from_json("body", feeds_schema("discord"))
    obj = landing.is_json_object(F.col("body"))
    r = resp.withColumn("rec", F.when(F.col("ok") & obj, rec))
    reason = (F.when(~F.col("ok"), F.lit("failed"))
              .when(F.col("rec").isNull(), F.lit("unparsable"))
              .when(F.col("rec.guild").isNull(), F.lit("no_guild"))
              .when(feeds.whole_number(F.col("rec.guild.id")).isNull(), F.lit("bad_guild_id")))
    failed = r.select(F.col("request_key").alias("nft_symbol"), reason.alias("reason"),
                      "run_id", "request_seq").where(F.col("reason").isNotNull())
    multi = (discord.where(F.col("nft_symbol").isNotNull()).groupBy("nft_symbol")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("nft_symbol"))
    ambiguous = resp.select(F.col("request_key").alias("nft_symbol"), "run_id", "request_seq") \
        .join(multi, "nft_symbol", "left_semi").withColumn("reason", F.lit("several_accounts"))
    return failed.unionByName(ambiguous.select("nft_symbol", "reason", "run_id", "request_seq"))


def feeds_schema(feed: str) -> str:
    from mintwatch.schemas import FEED_RECORDS
    return FEED_RECORDS[feed]


def flag_invalid_discords(raw: DataFrame, nfts: DataFrame, discord: DataFrame) -> DataFrame:
    """Catalog flags after a landing: any failure sets the flag; nothing clears it."""
    bad = discord_failures(raw, discord).select("nft_symbol").distinct() \
        .withColumn("_bad", F.lit(True))
    return nfts.join(bad, "nft_symbol", "left").select(
        "nft_id", "nft_symbol",
        F.when(F.col("_bad"), F.lit(True)).otherwise(F.col("discord_invalid"))
        .alias("discord_invalid"))


def not_stored(rows: DataFrame, series: DataFrame, entity: str) -> DataFrame:
    """Snapshots that the series lacks, so that a replayed landing adds none."""
    same = ["ingest_seq", "created_at", entity]
    known = series.select(*[F.col(c).alias("_" + c) for c in same])
    match = F.lit(True)
    for c in same:
        match = match & F.col(c).eqNullSafe(F.col("_" + c))
    return rows.join(known, match, "left_anti")


def discord_snapshots(raw: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows for successes whose symbol owns exactly one account; rejects."""
    ok = discord_successes(raw)
    owners = accounts.where(F.col("nft_symbol").isNotNull()).groupBy("nft_symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.min("discord_id").alias("_id"))
    j = ok.join(owners, "nft_symbol", "left")
    good = F.coalesce(F.col("_n") == 1, F.lit(False))
    rows = j.where(good).select(
        F.col("_id").alias("discord_id"), "nft_symbol", "approximate_member_count",
        "approximate_presence_count", "premium_subscription_count",
        F.col("fetched_at").alias("created_at"), F.col("request_seq").alias("ingest_seq"))
    rej = j.where(~good).select("run_id", "request_seq", "nft_symbol",
                                F.when(F.col("_n").isNull(), "no_account")
                                .otherwise("several_accounts").alias("reason"))
    return rows, rej


TWITTER_ACCOUNT_COLUMNS = column_names("twitter")


def first_claims(spark: SparkSession, candidates: DataFrame, keys: list[str], order: list[str]
                 ) -> DataFrame:
    """Records that win a first-come claim on every one of several keys.

    Processing records one by one in ``order``, a record is taken when none
    of its non-NULL key values was taken before. Each round takes the
    records that come first in all of their key groups (nothing earlier can
    block them), then drops the records they block; every round takes at
    least the earliest remaining record, so the rounds end, and usually one
    suffices.
    """
    from mintwatch.session import shared_dir
    shared_dir(spark)
    taken = None
    rest = candidates.withColumn("_order", F.struct(*order))
    while True:
        # A record wins when it is the earliest of every key group it is in.
        # Group minima are partial aggregations joined back, so a key held
        # by a third of the records still combines map-side.
        r = rest
        firsts = F.lit(True)
        for k in keys:
            mins = (rest.where(F.col(k).isNotNull()).groupBy(k)
                    .agg(F.min("_order").alias("_min_" + k)))
            r = r.join(mins, k, "left")
            firsts = firsts & (F.col(k).isNull() | (F.col("_order") == F.col("_min_" + k)))
        r = r.withColumn("_win", firsts).drop(*["_min_" + k for k in keys]).checkpoint()
        won = r.where(F.col("_win")).drop("_win")
        taken = won if taken is None else taken.unionByName(won)
        rest = r.where(~F.col("_win")).drop("_win")
        for k in keys:
            rest = rest.join(won.where(F.col(k).isNotNull()).select(k).distinct(), k,
                             "left_anti")
        rest = rest.checkpoint()
        if rest.limit(1).count() == 0:
            return taken.drop("_order")


def register_twitter_accounts(spark: SparkSession, raw: DataFrame,
                              twitter: DataFrame) -> DataFrame:
    """New accounts for profiles whose symbol and platform id are both unknown."""
    prof = feeds.twitter_first_profiles(raw).select(
        "run_id", "request_seq", F.col("request_key").alias("nft_symbol"),
        F.col("p.id").alias("remote_id"), "p.screen_name", "p.name", "p.protected",
        "p.age_gated")
    prof = prof.where(F.col("nft_symbol").isNotNull())
    known_sym = twitter.where(F.col("nft_symbol").isNotNull()).select("nft_symbol")
    known_rid = twitter.where(F.col("remote_id").isNotNull()).select("remote_id")
    cand = prof.join(known_sym, "nft_symbol", "left_anti").join(known_rid, "remote_id",
                                                                 "left_anti")
    won = first_claims(spark, cand, ["nft_symbol", "remote_id"], ["run_id", "request_seq"])
    numbered = number_in_order(with_request_bucket(won), ["run_id", "_bucket"],
                               ["request_seq"], max_id(twitter, "twitter_id"), "twitter_id")
    return numbered.select(*TWITTER_ACCOUNT_COLUMNS)


def twitter_snapshots(raw: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follower rows for profiles whose symbol has exactly one bridge row; rejects."""
    prof = feeds.twitter_first_profiles(raw).select(
        "run_id", "request_seq", F.col("request_key").alias("nft_symbol"), "fetched_at",
        "p.followers_count", "p.formatted_followers_count")
    per_sym = links.groupBy("nft_symbol").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("twitter_id").alias("_id"))
    j = prof.join(per_sym, "nft_symbol", "left")
    good = F.coalesce(F.col("_n") == 1, F.lit(False))
    rows = j.where(good).select(F.col("_id").alias("twitter_id"), "followers_count",
                                "formatted_followers_count",
                                F.col("fetched_at").alias("created_at"),
                                F.col("request_seq").alias("ingest_seq"))
    rej = j.where(~good).select("run_id", "request_seq", "nft_symbol",
                                F.when(F.col("_n").isNull(), "no_link")
                                .otherwise("several_links").alias("reason"))
    return rows, rej


# ---- market -------------------------------------------------------------------------------------

def market_snapshot_rows(responses: DataFrame, nfts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Market rows from deduplicated market responses; rejects with a reason.

    The symbol is the requested one; zero metrics are stored as NULL. Rows
    carry ``run_id`` after the table's columns, to identify the response.
    """
    rec = F.from_json("body", feeds_schema("market"))
    obj = landing.is_json_object(F.col("body"))
    r = responses.withColumn("rec", F.when(F.col("ok") & obj, rec))
    symbols = nfts.where(F.col("nft_symbol").isNotNull()).select(
        F.col("nft_symbol").alias("request_key")).distinct().withColumn("_known", F.lit(True))
    j = r.join(symbols, "request_key", "left")
    reason = (F.when(~F.col("ok"), F.lit("failed"))
              .when(F.col("rec").isNull(), F.lit("unparsable"))
              .when(F.col("_known").isNull(), F.lit("unknown_symbol")))
    j = j.withColumn("reason", reason)
    rows = j.where(F.col("reason").isNull()).select(
        F.col("request_key").alias("nft_symbol"),
        zero_to_null(F.col("rec.floorPrice")).alias("floor_price"),
        zero_to_null(F.col("rec.listedCount")).alias("listed_count"),
        zero_to_null(F.col("rec.avgPrice24hr")).alias("average_24h_price"),
        zero_to_null(F.col("rec.volumeAll")).alias("total_volume"),
        F.col("fetched_at").alias("created_at"), F.col("request_seq").alias("ingest_seq"),
        "run_id")
    rej = j.where(F.col("reason").isNotNull()).select("run_id", "request_seq", "request_key",
                                                       "reason")
    return rows, rej
