"""Read-only report jobs over the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from mintwatch.operators import daily, links, market, sales, snapshots, trades
from mintwatch.session import AS_OF
from mintwatch.sources.state import State
from mintwatch.sources.tables import Tables


def collection_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship overview: each collection with its latest market and social data."""
    t = Tables(spark, data_dir)
    return market.collection_overview(t.nfts, t.nft_market, t.discord_nfts, t.discord_stats,
                                      t.twitter_nfts, t.twitter_stats)


def current_overview(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """The overview over the tables that runs keep up to date in ``store``. It reads the
    newest row of each collection and account, not their series."""
    state = State.last_committed(spark, data_dir, store)
    return market.collection_overview(
        state["nfts"], state.latest("nft_market"), state["discord_nfts"],
        state.latest("discord_stats"), state["twitter_nfts"], state.latest("twitter_stats"))


def latest_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_market(Tables(spark, data_dir).nft_market)


def latest_discord_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(Tables(spark, data_dir).discord_stats, "discord_id")


def latest_twitter_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(Tables(spark, data_dir).twitter_stats, "twitter_id")


def earliest_discord_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.earliest_snapshot(Tables(spark, data_dir).discord_stats, "discord_id")


def earliest_twitter_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.earliest_snapshot(Tables(spark, data_dir).twitter_stats, "twitter_id")


def daily_floor_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.daily_floor_series(Tables(spark, data_dir).nft_market)


def discord_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.growth(Tables(spark, data_dir).discord_stats, "discord_id",
                            "approximate_member_count", "first_members", "last_members")


def twitter_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.growth(Tables(spark, data_dir).twitter_stats, "twitter_id",
                            "followers_count", "first_followers", "last_followers")


def completed_sales_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                        hours: int = 72, window: str = "older") -> DataFrame:
    return sales.completed_sales(Tables(spark, data_dir).nft_activity, as_of, hours, window)


def sales_by_collection_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                            hours: int = 72) -> DataFrame:
    """Collections ranked by sales older than the window (the project's report)."""
    return sales.sales_by_collection(Tables(spark, data_dir).nft_activity, as_of, hours, "older")


def sales_by_collection_recent_job(spark: SparkSession, data_dir: str,
                                   as_of: _dt.datetime = AS_OF, hours: int = 72) -> DataFrame:
    """Collections ranked by sales inside the window."""
    return sales.sales_by_collection(Tables(spark, data_dir).nft_activity, as_of, hours, "recent")


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(Tables(spark, data_dir).nft_activity)


def wallet_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.wallet_activity(Tables(spark, data_dir).nft_activity)


def activity_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.activity_type_mix(Tables(spark, data_dir).nft_activity)


def distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.distinct_buyers(Tables(spark, data_dir).nft_activity)


def buyer_concentration_job(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Share of each collection's sales bought by its ten busiest buyers."""
    return sales.buyer_concentration(Tables(spark, data_dir).nft_activity, top)


def approx_distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_distinct_buyers(Tables(spark, data_dir).nft_activity)


def approx_sale_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_sale_price_quantiles(Tables(spark, data_dir).nft_activity)


def scaled_market_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return market.scaled_market_history(t.nft_market, t.nfts)


def top_volume_collections_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    return market.top_volume_collections(t.nft_market, t.nfts, k)


def market_change_24h_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_change_24h(Tables(spark, data_dir).nft_market)


def floor_price_trend_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                          days: int = 7) -> DataFrame:
    return market.floor_price_trend(Tables(spark, data_dir).nft_market, as_of, days)


def social_floor_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    samples = market.social_floor_samples(t.nfts, t.nft_market, t.discord_nfts, t.discord_stats,
                                          t.twitter_nfts, t.twitter_stats)
    return market.fit_two_regressors(spark, samples)


def shared_url_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return links.shared_url_counts(t.nfts, t.discord_nfts, t.twitter_nfts)


def collection_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return links.collection_clusters(t.nfts, t.discord_nfts, t.twitter_nfts)


def shared_discord_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return links.shared_discord_pairs(t.nfts, t.discord)


def shared_twitter_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return links.shared_twitter_pairs(t.nfts, t.twitter)


def infer_discord_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return links.infer_discord_links(t.nfts, t.discord_nfts)


def infer_twitter_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return links.infer_twitter_links(t.nfts, t.twitter_nfts)


def listing_pressure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily.listing_pressure(t.nft_market, t.nfts, t.nft_activity)


def collection_day_panel_job(spark: SparkSession, data_dir: str,
                             last_day: _dt.date = daily.LAST_DAY) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily.collection_day_panel(t.nft_market, t.nft_activity, t.discord_nfts,
                                      t.discord_stats, t.twitter_nfts, t.twitter_stats, last_day)


def sale_floor_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trades.sale_floor_ratio(t.nft_activity, t.nft_market)


def token_resales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.token_resales(Tables(spark, data_dir).nft_activity)


def shared_audiences_job(spark: SparkSession, data_dir: str, min_buyers: int = 5) -> DataFrame:
    return trades.shared_audiences(Tables(spark, data_dir).nft_activity, min_buyers)
