"""Which collections the collectors should poll, and what to request.

"Fresh" means the entity's latest snapshot is newer than the cutoff, or has
no time at all (a NULL time counts as the newest poll). That is the same as
"some snapshot is NULL-timed or newer than the cutoff", which is a plain
filter the Parquet scan can apply, followed by a semi or anti join: no
per-entity sort is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.functions.columns import (DISCORD_INVITE_PREFIXES, TWITTER_PREFIXES, non_empty,
                                         strip_prefixes, ts_literal)
from mintwatch.session import AS_OF


def _fresh(stats: DataFrame, key: str, as_of: _dt.datetime, hours: float) -> DataFrame:
    cutoff = ts_literal(as_of - _dt.timedelta(hours=hours))
    return (stats.where(F.col("created_at").isNull() | (F.col("created_at") > cutoff))
            .select(key).distinct())


def invite_code(url: F.Column) -> F.Column:
    """The Discord invite code: the URL with the known prefixes removed."""
    return strip_prefixes(url, DISCORD_INVITE_PREFIXES)


def twitter_handle(url: F.Column) -> F.Column:
    """The Twitter handle: the URL with the known prefixes removed."""
    return strip_prefixes(url, TWITTER_PREFIXES)


def pollable_discord(nfts: DataFrame) -> DataFrame:
    """Catalog rows with a usable symbol, a valid flag and an invite URL."""
    return nfts.where(non_empty(F.col("nft_symbol")) & (F.col("discord_invalid") == F.lit(False))
                      & non_empty(F.col("discord")) & (F.col("discord") != F.lit("undefined"))
                      ).select("nft_id", "nft_symbol", "discord")


def pollable_twitter(nfts: DataFrame) -> DataFrame:
    """Catalog rows with a usable symbol and Twitter URL."""
    return nfts.where(non_empty(F.col("nft_symbol")) & non_empty(F.col("twitter"))).select(
        "nft_id", "nft_symbol", "twitter")


def pollable_symbols(nfts: DataFrame) -> DataFrame:
    """Every usable symbol, once for the market collector and once for activity."""
    syms = nfts.where(non_empty(F.col("nft_symbol"))).select("nft_symbol").distinct()
    collectors = F.explode(F.array(F.lit("market"), F.lit("activity")))
    return syms.select("nft_symbol", collectors.alias("collector"))


def plan_discord_refresh(nfts: DataFrame, discord_stats: DataFrame, as_of: _dt.datetime = AS_OF,
                         hours: float = 3) -> DataFrame:
    """Pollable collections whose Discord stats are stale, with the invite code.

    Freshness is looked up by the snapshot's collection symbol; a collection
    never polled is always due.
    """
    fresh = _fresh(discord_stats.where(F.col("nft_symbol").isNotNull()), "nft_symbol", as_of, hours)
    due = pollable_discord(nfts).join(fresh, "nft_symbol", "left_anti")
    return due.select("nft_symbol", "discord", invite_code(F.col("discord")).alias("invite_code"))


def plan_twitter_refresh(nfts: DataFrame, twitter: DataFrame, twitter_stats: DataFrame,
                         as_of: _dt.datetime = AS_OF, hours: float = 3) -> DataFrame:
    """Pollable collections whose own Twitter account is stale, with the handle.

    Only accounts the collection owns count; sharing an account through a
    link does not make a collection fresh.
    """
    fresh_accounts = _fresh(twitter_stats, "twitter_id", as_of, hours)
    fresh_symbols = (twitter.where(F.col("nft_symbol").isNotNull())
                     .join(fresh_accounts, "twitter_id", "left_semi")
                     .select("nft_symbol").distinct())
    due = pollable_twitter(nfts).join(fresh_symbols, "nft_symbol", "left_anti")
    return due.select("nft_symbol", "twitter", twitter_handle(F.col("twitter")).alias("handle"))


def discord_pending_ids(nfts: DataFrame, discord_stats: DataFrame, as_of: _dt.datetime = AS_OF,
                        hours: float = 1) -> DataFrame:
    """Discord-valid catalog rows with no snapshot in the last ``hours``, by id."""
    valid = nfts.where((F.col("discord_invalid") == F.lit(False)) & F.col("discord").isNotNull())
    fresh = _fresh(discord_stats.where(F.col("nft_symbol").isNotNull()), "nft_symbol", as_of, hours)
    return valid.join(fresh, "nft_symbol", "left_anti").select("nft_id", "discord")


def discord_invite_codes(nfts: DataFrame) -> DataFrame:
    """Invite code of every catalog Discord URL."""
    return nfts.where(F.col("discord").isNotNull()).select(
        "nft_id", "discord", invite_code(F.col("discord")).alias("invite_code"))


def twitter_handles(nfts: DataFrame) -> DataFrame:
    """Handle of every catalog Twitter URL."""
    return nfts.where(F.col("twitter").isNotNull()).select(
        "nft_id", "twitter", twitter_handle(F.col("twitter")).alias("handle"))


# Reference SQL (DuckDB dialect) stating the same results, used as test oracles.
# DuckDB's regexp_replace without the 'g' option replaces the first match only.

def _strip_sql(col: str, prefixes: tuple[str, ...]) -> str:
    out = col
    for p in prefixes:
        out = f"regexp_replace({out}, '{p.replace('.', chr(92) + '.')}', '')"
    return out


POLLABLE_DISCORD_SQL = """
SELECT nft_id, nft_symbol, discord FROM nfts
WHERE nft_symbol <> '' AND discord_invalid = false AND discord <> '' AND discord <> 'undefined'
"""

POLLABLE_TWITTER_SQL = """
SELECT nft_id, nft_symbol, twitter FROM nfts WHERE nft_symbol <> '' AND twitter <> ''
"""

POLLABLE_SYMBOLS_SQL = """
SELECT DISTINCT nft_symbol, c.collector FROM nfts,
  (VALUES ('market'), ('activity')) AS c(collector) WHERE nft_symbol <> ''
"""

DISCORD_INVITE_CODES_SQL = f"""
SELECT nft_id, discord, {_strip_sql('discord', DISCORD_INVITE_PREFIXES)} AS invite_code
FROM nfts WHERE discord IS NOT NULL
"""

TWITTER_HANDLES_SQL = f"""
SELECT nft_id, twitter, {_strip_sql('twitter', TWITTER_PREFIXES)} AS handle
FROM nfts WHERE twitter IS NOT NULL
"""

_LATEST_BY = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
   ORDER BY created_at DESC NULLS FIRST, ingest_seq DESC) AS rn FROM {table}
   WHERE {key} IS NOT NULL) WHERE rn = 1)"""

PLAN_DISCORD_REFRESH_SQL = f"""
WITH s AS {_LATEST_BY.format(key="nft_symbol", table="discord_stats")}
SELECT n.nft_symbol, n.discord, {_strip_sql('n.discord', DISCORD_INVITE_PREFIXES)} AS invite_code
FROM nfts n LEFT JOIN s ON s.nft_symbol = n.nft_symbol
WHERE n.nft_symbol <> '' AND n.discord_invalid = false AND n.discord <> ''
  AND n.discord <> 'undefined'
  AND NOT (s.nft_symbol IS NOT NULL AND (s.created_at IS NULL
           OR s.created_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 3 HOURS))
"""

PLAN_TWITTER_REFRESH_SQL = f"""
WITH s AS {_LATEST_BY.format(key="twitter_id", table="twitter_stats")},
fresh AS (SELECT DISTINCT t.nft_symbol FROM twitter t JOIN s ON s.twitter_id = t.twitter_id
          WHERE s.created_at IS NULL
             OR s.created_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 3 HOURS)
SELECT n.nft_symbol, n.twitter, {_strip_sql('n.twitter', TWITTER_PREFIXES)} AS handle
FROM nfts n WHERE n.nft_symbol <> '' AND n.twitter <> ''
  AND n.nft_symbol NOT IN (SELECT nft_symbol FROM fresh WHERE nft_symbol IS NOT NULL)
"""

DISCORD_PENDING_IDS_SQL = f"""
WITH s AS {_LATEST_BY.format(key="nft_symbol", table="discord_stats")}
SELECT n.nft_id, n.discord FROM nfts n LEFT JOIN s ON s.nft_symbol = n.nft_symbol
WHERE n.discord_invalid = false AND n.discord IS NOT NULL
  AND NOT (s.nft_symbol IS NOT NULL AND (s.created_at IS NULL
           OR s.created_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOURS))
"""
