"""Jobs over the landed API responses: typed readers, cleaning, page
assembly and landing reports. Readers also write the rejects of their feed
(failed and unparsable responses, with a reason) to ``out_dir`` or, without
it, to a new folder under the shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintwatch.operators import feeds, merge
from mintwatch.session import scratch_path
from mintwatch.sources import landing
from mintwatch.sources.tables import Tables, write_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).api_responses


def _with_rejects(spark: SparkSession, data_dir: str, feed: str, rows: DataFrame,
                  out_dir: str | None) -> DataFrame:
    rej = landing.rejects(landing.responses(_raw(spark, data_dir), feed), feed)
    write_table(rej, out_dir or scratch_path(spark, f"read-{feed}"), f"{feed}_rejects")
    return rows


def read_collections_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "collections",
                         feeds.read_collections(_raw(spark, data_dir)), out_dir)


def read_launchpad_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "launchpad",
                         feeds.read_launchpad(_raw(spark, data_dir)), out_dir)


def read_drops_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "drops", feeds.read_drops(_raw(spark, data_dir)),
                         out_dir)


def read_market_stats_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "market",
                         feeds.read_market_stats(_raw(spark, data_dir)), out_dir)


def read_discord_invites_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "discord",
                         feeds.read_discord_invites(_raw(spark, data_dir)), out_dir)


def read_twitter_profiles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "twitter",
                         feeds.read_twitter_profiles(_raw(spark, data_dir)), out_dir)


def read_activities_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    return _with_rejects(spark, data_dir, "activity",
                         feeds.read_activities(_raw(spark, data_dir)), out_dir)


def assemble_collection_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.assemble_collection_pages(_raw(spark, data_dir))


def assemble_activity_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.assemble_activity_pages(_raw(spark, data_dir))


def normalize_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_drops(_raw(spark, data_dir))


def normalize_launchpad_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_launchpad(_raw(spark, data_dir))


def normalize_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_collections(_raw(spark, data_dir))


def normalize_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_sales(_raw(spark, data_dir))


def flatten_discord_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_discord(_raw(spark, data_dir))


def parse_launch_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_launch_dates(_raw(spark, data_dir))


def union_catalog_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.union_catalog_feeds(_raw(spark, data_dir))


def landing_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.landing_health(_raw(spark, data_dir))


def conflicting_sale_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feeds.conflicting_sale_keys(t.nft_activity, t.api_responses)


def match_twitter_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feeds.match_twitter_accounts(t.api_responses, t.twitter)


def resolve_account_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feeds.resolve_account_ids(t.api_responses, t.discord)


def upsert_collections_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Incoming catalog records the upsert refuses; written as rejects when asked."""
    t = Tables(spark, data_dir)
    batch = merge.ordered_catalog_batch(t.api_responses)
    rej = merge.upsert_collections_rejects(batch, t.nfts)
    if out_dir:
        write_table(rej, out_dir, "catalog_rejects")
    return rej


def upsert_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sale record classified against the stored log."""
    t = Tables(spark, data_dir)
    c = merge.classify_sales(merge.landed_sales(t.api_responses), t.nft_activity, t.nfts)
    return c.select("run_id", "request_seq", "position", "signature", "nft_symbol", "outcome")


def landing_rejects_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Writes the rejects of every feed and returns them."""
    found = landing.landing_rejects(_raw(spark, data_dir))
    path = write_table(found, out_dir or scratch_path(spark, "landing"), "landing_rejects")
    return spark.read.schema(found.schema).parquet(path)
