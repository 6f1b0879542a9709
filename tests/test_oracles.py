"""Each report equals its DuckDB statement on the sample tables and the odd ones."""

import os

import pytest

from compare import assert_same, duck
from mintwatch.operators import (daily, links, market, quality, refresh, sales, snapshots,
                                 trades)
from mintwatch.plans import landing, maintenance, reports
from mintwatch.sources.landing import LANDING_REJECTS_SQL

CASES = [
    (reports.collection_overview_job, market.COLLECTION_OVERVIEW_SQL),
    (reports.latest_market_job, snapshots.LATEST_MARKET_SQL),
    (reports.latest_discord_stats_job, snapshots.LATEST_DISCORD_STATS_SQL),
    (reports.latest_twitter_stats_job, snapshots.LATEST_TWITTER_STATS_SQL),
    (reports.earliest_discord_stats_job, snapshots.EARLIEST_DISCORD_STATS_SQL),
    (reports.earliest_twitter_stats_job, snapshots.EARLIEST_TWITTER_STATS_SQL),
    (reports.daily_floor_series_job, snapshots.DAILY_FLOOR_SERIES_SQL),
    (reports.discord_growth_job, snapshots.DISCORD_GROWTH_SQL),
    (reports.twitter_growth_job, snapshots.TWITTER_GROWTH_SQL),
    (reports.completed_sales_job, sales.COMPLETED_SALES_SQL),
    (reports.sales_by_collection_job, sales.SALES_BY_COLLECTION_SQL),
    (reports.sales_by_collection_recent_job, sales.SALES_BY_COLLECTION_RECENT_SQL),
    (reports.daily_sales_job, sales.DAILY_SALES_SQL),
    (reports.wallet_activity_job, sales.WALLET_ACTIVITY_SQL),
    (reports.activity_type_mix_job, sales.ACTIVITY_TYPE_MIX_SQL),
    (reports.distinct_buyers_job, sales.DISTINCT_BUYERS_SQL),
    (reports.buyer_concentration_job, sales.BUYER_CONCENTRATION_SQL),
    (reports.scaled_market_history_job, market.SCALED_MARKET_HISTORY_SQL),
    (reports.top_volume_collections_job, market.TOP_VOLUME_COLLECTIONS_SQL),
    (reports.market_change_24h_job, market.MARKET_CHANGE_24H_SQL),
    (reports.floor_price_trend_job, market.FLOOR_PRICE_TREND_SQL),
    (maintenance.pollable_discord_job, refresh.POLLABLE_DISCORD_SQL),
    (maintenance.pollable_twitter_job, refresh.POLLABLE_TWITTER_SQL),
    (maintenance.pollable_symbols_job, refresh.POLLABLE_SYMBOLS_SQL),
    (maintenance.discord_invite_codes_job, refresh.DISCORD_INVITE_CODES_SQL),
    (maintenance.twitter_handles_job, refresh.TWITTER_HANDLES_SQL),
    (maintenance.plan_discord_refresh_job, refresh.PLAN_DISCORD_REFRESH_SQL),
    (maintenance.plan_twitter_refresh_job, refresh.PLAN_TWITTER_REFRESH_SQL),
    (maintenance.discord_pending_ids_job, refresh.DISCORD_PENDING_IDS_SQL),
    (reports.shared_discord_pairs_job, links.SHARED_DISCORD_PAIRS_SQL),
    (reports.shared_twitter_pairs_job, links.SHARED_TWITTER_PAIRS_SQL),
    (reports.infer_discord_links_job, links.INFER_DISCORD_LINKS_SQL),
    (reports.infer_twitter_links_job, links.INFER_TWITTER_LINKS_SQL),
    (maintenance.backfill_links_job, links.BACKFILL_LINKS_SQL),
    (maintenance.repair_links_job, links.REPAIR_LINKS_SQL),
    (reports.shared_url_counts_job, links.SHARED_URL_COUNTS_SQL),
    (reports.listing_pressure_job, daily.LISTING_PRESSURE_SQL),
    (reports.collection_day_panel_job, daily.COLLECTION_DAY_PANEL_SQL),
    (reports.sale_floor_ratio_job, trades.SALE_FLOOR_RATIO_SQL),
    (reports.token_resales_job, trades.TOKEN_RESALES_SQL),
    (reports.shared_audiences_job, trades.SHARED_AUDIENCES_SQL),
    (landing.landing_rejects_job, LANDING_REJECTS_SQL),
    (maintenance.validate_tables_job, quality.VALIDATE_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)
