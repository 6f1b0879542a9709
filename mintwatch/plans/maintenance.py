"""Jobs that plan collector work and maintain the stored tables.

Jobs that change a table write a complete new version under ``out_dir``
(a fresh folder in the shared working folder by default) and never write
over the tables they read.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.operators import links, merge, quality, refresh
from mintwatch.schemas import column_names
from mintwatch.session import AS_OF, scratch_path
from mintwatch.sources.tables import Tables, write_table


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or scratch_path(spark, label)


def pollable_discord_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.pollable_discord(Tables(spark, data_dir).nfts)


def pollable_twitter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.pollable_twitter(Tables(spark, data_dir).nfts)


def pollable_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.pollable_symbols(Tables(spark, data_dir).nfts)


def discord_pending_ids_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                            hours: float = 1) -> DataFrame:
    t = Tables(spark, data_dir)
    return refresh.discord_pending_ids(t.nfts, t.discord_stats, as_of, hours)


def discord_invite_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.discord_invite_codes(Tables(spark, data_dir).nfts)


def twitter_handles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.twitter_handles(Tables(spark, data_dir).nfts)


def plan_discord_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             as_of: _dt.datetime = AS_OF, hours: float = 3) -> DataFrame:
    """Write the Discord refresh list for the collector and return it."""
    t = Tables(spark, data_dir)
    plan = refresh.plan_discord_refresh(t.nfts, t.discord_stats, as_of, hours)
    root = _out(spark, out_dir, "discord-refresh")
    path = write_table(plan, root, "discord_refresh")
    return spark.read.parquet(path)


def plan_twitter_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             as_of: _dt.datetime = AS_OF, hours: float = 3) -> DataFrame:
    """Write the Twitter refresh list for the collector and return it."""
    t = Tables(spark, data_dir)
    plan = refresh.plan_twitter_refresh(t.nfts, t.twitter, t.twitter_stats, as_of, hours)
    root = _out(spark, out_dir, "twitter-refresh")
    path = write_table(plan, root, "twitter_refresh")
    return spark.read.parquet(path)


def _bridge_rows(df: DataFrame, kind: str) -> DataFrame:
    id_col = "discord_id" if kind == "discord" else "twitter_id"
    return df.where(F.col("kind") == kind).select(F.col("account_id").alias(id_col), "nft_symbol")


def backfill_links_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Owner links missing from the bridges; writes bridges with them appended."""
    t = Tables(spark, data_dir)
    root = _out(spark, out_dir, "backfill-links")
    add = links.backfill_links(t.discord, t.discord_nfts, t.twitter, t.twitter_nfts)
    path = write_table(add, root, "added_links")
    add = spark.read.parquet(path)
    for kind in ("discord", "twitter"):
        bridge = t[f"{kind}_nfts"]
        write_table(bridge.unionByName(_bridge_rows(add, kind)), root, f"{kind}_nfts")
    return add


def repair_links_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Rebuild both bridges (backfill, then URL-sibling adoption) as new versions."""
    t = Tables(spark, data_dir)
    root = _out(spark, out_dir, "repair-links")
    rows = links.repair_links(t.nfts, t.discord, t.discord_nfts, t.twitter, t.twitter_nfts)
    path = write_table(rows, root, "bridges")
    rows = spark.read.parquet(path)
    for kind in ("discord", "twitter"):
        write_table(_bridge_rows(rows, kind), root, f"{kind}_nfts")
    return rows


def register_discord_accounts_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """New Discord accounts from the landing; appends them and their links."""
    t = Tables(spark, data_dir)
    root = _out(spark, out_dir, "discord-accounts")
    new = merge.register_discord_accounts(t.api_responses, t.discord)
    path = write_table(new, root, "new_discord")
    new = spark.read.parquet(path)
    write_table(t.discord.unionByName(new), root, "discord")
    write_table(t.discord_nfts.unionByName(new.select("discord_id", "nft_symbol")), root,
                "discord_nfts")
    return new


def register_twitter_accounts_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """New Twitter accounts from the landing; appends them and their links."""
    t = Tables(spark, data_dir)
    root = _out(spark, out_dir, "twitter-accounts")
    new = merge.register_twitter_accounts(spark, t.api_responses, t.twitter)
    path = write_table(new, root, "new_twitter")
    new = spark.read.parquet(path)
    write_table(t.twitter.unionByName(new), root, "twitter")
    write_table(t.twitter_nfts.unionByName(new.select("twitter_id", "nft_symbol")), root,
                "twitter_nfts")
    return new


def flag_invalid_discords_job(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Catalog flags after the landing; writes the catalog with the new flags."""
    t = Tables(spark, data_dir)
    root = _out(spark, out_dir, "discord-flags")
    flags = merge.flag_invalid_discords(t.api_responses, t.nfts, t.discord)
    path = write_table(flags, root, "discord_flags")
    flags = spark.read.parquet(path)
    cols = column_names("nfts")
    catalog = (t.nfts.drop("discord_invalid")
               .join(flags.select("nft_id", "discord_invalid"), "nft_id", "left")
               .select(*cols))
    write_table(catalog, root, "nfts")
    return flags


def validate_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Every constraint violation; splits each table into accepted rows and rejects.

    Each table is written once, with the ``reasons`` against its rows, in a
    partition ``accepted=true`` and one ``accepted=false``. The violations of all
    tables are written as ``rejects``.
    """
    t = Tables(spark, data_dir)
    tables = {n: t[n] for n in quality.CHECKED}
    root = _out(spark, out_dir, "validate")
    parts = []
    for name in quality.CHECKED:
        rows = quality.judged(tables, name).withColumn("accepted", F.size("reasons") == 0)
        path = write_table(rows, root, name, ["accepted"])
        refused = spark.read.schema(rows.schema).parquet(path).where(~F.col("accepted"))
        parts.append(quality.rejects(refused, name))
    return spark.read.parquet(write_table(reduce(DataFrame.unionByName, parts), root, "rejects"))
