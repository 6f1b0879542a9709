"""Declared schemas of the stored tables and of the landed API records.

Every read goes through one of these, so nothing is ever inferred.
`money` is decimal(28,9): fractional SOL prices and lamport totals both fit,
and the scale leaves room for exact sums.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

MONEY = "decimal(28,9)"


def _ddl(text: str) -> str:
    return text.replace("money", MONEY)


class _Schemas(dict):
    """Table name to StructType, parsed on first use (parsing needs a session)."""

    def __init__(self, ddl: dict[str, str]):
        super().__init__()
        self._ddl = ddl

    def __getitem__(self, name: str) -> StructType:
        if not dict.__contains__(self, name):
            dict.__setitem__(self, name, StructType.fromDDL(self._ddl[name]))
        return dict.__getitem__(self, name)

    def __contains__(self, name) -> bool:
        return name in self._ddl

    def __iter__(self):
        return iter(self._ddl)

    def keys(self):
        return self._ddl.keys()


TABLE_DDL: dict[str, str] = {
    "nfts": _ddl(
        "nft_id bigint, nft_symbol string, name string, description string, image string, "
        "twitter string, discord string, website string, code string, mint_size bigint, "
        "mint_price money, mint_date timestamp, has_issue boolean, notes string, chain string, "
        "has_staking boolean, has_token boolean, is_doxxed boolean, mint_marketplace_id bigint, "
        "created_at timestamp, discord_invalid boolean"),
    "discord": _ddl(
        "discord_id bigint, nft_symbol string, type int, expires_at timestamp, guild_id bigint, "
        "name string, splash string, banner string, description string, icon string, "
        "verification_level int, vanity_url_code string, nsfw boolean, nsfw_level int"),
    "discord_nfts": _ddl("discord_id bigint, nft_symbol string"),
    "discord_stats": _ddl(
        "discord_id bigint, nft_symbol string, approximate_member_count bigint, "
        "approximate_presence_count bigint, premium_subscription_count int, "
        "created_at timestamp, ingest_seq bigint"),
    "twitter": _ddl(
        "twitter_id bigint, nft_symbol string, screen_name string, name string, "
        "protected boolean, age_gated boolean, remote_id string"),
    "twitter_nfts": _ddl("twitter_id bigint, nft_symbol string"),
    "twitter_stats": _ddl(
        "twitter_id bigint, followers_count bigint, formatted_followers_count string, "
        "created_at timestamp, ingest_seq bigint"),
    "nft_market": _ddl(
        "nft_symbol string, floor_price money, listed_count bigint, average_24h_price money, "
        "total_volume money, created_at timestamp, ingest_seq bigint"),
    "nft_activity": _ddl(
        "activity_id bigint, signature string, type string, source string, token_mint string, "
        "nft_symbol string, slot bigint, blocktime bigint, buyer string, buyer_referral string, "
        "seller string, seller_referral string, price money, created_at timestamp, "
        "updated_at timestamp"),
    "api_responses": _ddl(
        "feed string, run_id bigint, request_key string, request_seq bigint, page_offset int, "
        "ok boolean, fetched_at timestamp, body string"),
}

TABLES = _Schemas(TABLE_DDL)


def column_names(table: str) -> list[str]:
    """Column names of a stored table, in order, without needing a session."""
    parts = re.split(r",(?![^()]*\))", TABLE_DDL[table])
    return [p.strip().split()[0] for p in parts]

# Record shapes of the seven landed feeds, as the public APIs return them.
COLLECTION_RECORD = (
    "symbol string, name string, description string, image string, twitter string, "
    "discord string, website string, categories array<string>")
LAUNCHPAD_RECORD = (
    f"symbol string, name string, description string, featured boolean, image string, "
    f"price {MONEY}, size bigint, launchDatetime string")
DROP_RECORD = (
    "name string, symbol string, description string, "
    "links struct<twitter:string,discord:string,website:string>, "
    "assets struct<profileImage:string>, launchDate string, isMeLaunchPad boolean, upvote bigint")
MARKET_RECORD = (
    f"symbol string, floorPrice {MONEY}, listedCount bigint, avgPrice24hr {MONEY}, "
    f"volumeAll {MONEY}")
DISCORD_RECORD = (
    "code string, type int, expires_at string, "
    "guild struct<id:string,name:string,splash:string,banner:string,description:string,"
    "icon:string,features:array<string>,verification_level:int,vanity_url_code:string,"
    "premium_subscription_count:int,nsfw:boolean,nsfw_level:int>, "
    "channel struct<id:string,name:string,type:int>, "
    "approximate_member_count bigint, approximate_presence_count bigint")
TWITTER_RECORD = (
    "following boolean, id string, screen_name string, name string, protected boolean, "
    "followers_count bigint, formatted_followers_count string, age_gated boolean")
ACTIVITY_RECORD = (
    f"signature string, type string, source string, tokenMint string, collection string, "
    f"slot bigint, blockTime bigint, buyer string, buyerReferral string, seller string, "
    f"sellerReferral string, price {MONEY}")

FEED_RECORDS: dict[str, str] = {
    "collections": COLLECTION_RECORD,
    "launchpad": LAUNCHPAD_RECORD,
    "drops": DROP_RECORD,
    "market": MARKET_RECORD,
    "discord": DISCORD_RECORD,
    "twitter": TWITTER_RECORD,
    "activity": ACTIVITY_RECORD,
}

# Feeds whose body is one JSON object; all others are JSON arrays of objects.
OBJECT_FEEDS = frozenset({"market", "discord"})

# Catalog feeds merge in this order within a run; earlier feeds win ties.
CATALOG_FEED_ORDER = ("drops", "launchpad", "collections")

# Page sizes the collectors request; a shorter page is the last one.
COLLECTIONS_PAGE_SIZE = 200
ACTIVITY_PAGE_SIZE = 500
# The activity collector never asks beyond this offset.
ACTIVITY_MAX_OFFSET = 10_000
