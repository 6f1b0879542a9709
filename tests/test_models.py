"""Queries without a SQL statement, checked against row-at-a-time models,
exact computations, or their stated error bounds."""

import decimal
import math
import os

import numpy as np
import pytest

import models
from mintwatch.operators import feeds, merge
from mintwatch.plans import ingest, landing, reports
from mintwatch.sources.tables import Tables
from mintwatch.streaming import streams

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_read_activities_matches_json_parse(spark, data_dir):
    got = {(r.run_id, r.request_seq, r.position): (r.signature, r.price, r.buyer)
           for r in landing.read_activities_job(spark, data_dir).collect()}
    want = {}
    for r in models.responses(data_dir, "activity"):
        recs = models.parse_array(r["body"]) if r["ok"] else None
        for pos, rec in enumerate(recs or []):
            want[(r["run_id"], r["request_seq"], pos)] = (
                rec.get("signature"), models.money(rec.get("price")), rec.get("buyer"))
    assert got == want


def test_assemble_activity_pages_matches_paging_client(spark, data_dir):
    got = {(r.run_id, r.request_key, r.record_index, r.page_offset, r.signature)
           for r in landing.assemble_activity_pages_job(spark, data_dir).collect()}
    want = {(r["run_id"], r["request_key"], r["record_index"], r["page_offset"],
             r["rec"].get("signature")) for r in models.activity_pages(data_dir)}
    assert got == want


def test_upsert_activity_matches_sequential_store(spark, data_dir):
    got = {(r.run_id, r.request_seq, r.position, r.outcome)
           for r in landing.upsert_activity_job(spark, data_dir).collect()}
    assert got == models.sale_outcomes(data_dir)


def test_ingest_activity_appends_inserted_keys_once(spark, data_dir, tmp_path):
    log = ingest.ingest_activity_job(spark, data_dir, str(tmp_path / "a"))
    stored = Tables(spark, data_dir).nft_activity.count()
    inserted = sum(1 for o in models.sale_outcomes(data_dir) if o[3] == "inserted")
    assert log.count() == stored + inserted
    keys = log.groupBy("signature", "type").count().where("count > 1").count()
    assert keys == 0
    t = Tables(spark, data_dir)
    replay = merge.classify_sales(merge.landed_sales(t.api_responses), log, t.nfts)
    assert replay.where("outcome = 'inserted'").count() == 0
    created = log.where("created_at IS NOT NULL AND activity_id > {}".format(
        Tables(spark, data_dir).nft_activity.agg({"activity_id": "max"}).first()[0]))
    assert {r.signature: r.activity_id for r in created.collect()} == \
        models.new_sale_ids(data_dir)


def test_register_twitter_accounts_matches_sequential_client(spark, data_dir, tmp_path):
    from mintwatch.plans import maintenance
    got = {(r.twitter_id, r.nft_symbol, r.remote_id) for r in
           maintenance.register_twitter_accounts_job(spark, data_dir, str(tmp_path)).collect()}
    assert got == models.twitter_registrations(data_dir)


def test_collection_clusters_match_union_find(spark, data_dir):
    got = {r.nft_symbol: (r.cluster, r.cluster_size)
           for r in reports.collection_clusters_job(spark, data_dir).collect()}
    assert got == models.clusters(data_dir)


def test_approx_distinct_buyers_within_five_percent(spark, data_dir):
    exact = {r.nft_symbol: (r.sales, r.buyers)
             for r in reports.distinct_buyers_job(spark, data_dir).collect()}
    approx = reports.approx_distinct_buyers_job(spark, data_dir).collect()
    assert {r.nft_symbol for r in approx} == set(exact)
    for r in approx:
        sales, buyers = exact[r.nft_symbol]
        assert r.sales == sales
        assert abs(r.approx_buyers - buyers) <= 0.05 * buyers


def test_approx_quantiles_are_prices_near_the_exact_rank(spark, data_dir):
    t = Tables(spark, data_dir).nft_activity.where(
        "type = 'buyNow' AND buyer IS NOT NULL AND seller IS NOT NULL AND price IS NOT NULL")
    prices: dict = {}
    for r in t.select("nft_symbol", "price").collect():
        prices.setdefault(r.nft_symbol, []).append(float(r.price))
    for r in reports.approx_sale_price_quantiles_job(spark, data_dir).collect():
        ps = sorted(prices[r.nft_symbol])
        n = len(ps)
        assert r.sales == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            exact = ps[rank - 1]
            assert est in ps
            lo = ps.index(est) + 1
            hi = n - ps[::-1].index(est)
            assert lo - 0.01 * n - 1 <= rank <= hi + 0.01 * n + 1
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-12 or lo <= rank <= hi


def test_social_floor_fit_matches_numpy_least_squares(spark, data_dir):
    from mintwatch.operators import market
    t = Tables(spark, data_dir)
    s = market.social_floor_samples(t.nfts, t.nft_market, t.discord_nfts, t.discord_stats,
                                    t.twitter_nfts, t.twitter_stats).toPandas()
    got = {r.term: (r.coefficient, r.samples)
           for r in reports.social_floor_fit_job(spark, data_dir).collect()}
    if len(s) < 3:
        assert got == {}
        return
    x = np.column_stack([np.ones(len(s)), s.u.values, s.v.values])
    beta, *_ = np.linalg.lstsq(x, s.y.values, rcond=None)
    for term, b in zip(("intercept", "log_members", "log_followers"), beta):
        assert math.isclose(got[term][0], b, rel_tol=1e-6, abs_tol=1e-9)
        assert got[term][1] == len(s)


def test_market_stream_equals_batch_and_survives_restart(spark, data_dir, tmp_path):
    batch = {tuple(r) for r in ingest.ingest_market_job(spark, data_dir,
                                                         str(tmp_path / "b")).collect()}
    out = str(tmp_path / "s")
    first = {tuple(r) for r in streams.market_snapshot_stream(spark, data_dir, out).collect()}
    again = streams.market_snapshot_stream(spark, data_dir, out).collect()
    assert first == batch
    assert len(again) == len(first)


def test_hourly_stream_equals_batch(spark, data_dir, tmp_path):
    from mintwatch.operators import sales
    batch = {tuple(r) for r in sales.hourly_sales(Tables(spark, data_dir).nft_activity).collect()}
    got = {tuple(r) for r in streams.hourly_sales_stream(spark, data_dir,
                                                         str(tmp_path)).collect()}
    assert got == batch


def test_activity_dedup_stream_counts_each_response_once(spark, data_dir, tmp_path):
    got = {r.signature: r.sightings for r in
           streams.activity_dedup_stream(spark, data_dir, str(tmp_path)).collect()}
    want: dict = {}
    for r in models.responses(data_dir, "activity"):
        recs = models.parse_array(r["body"]) if r["ok"] else None
        for rec in recs or []:
            if rec.get("type") == "buyNow" and rec.get("signature") is not None:
                want[rec["signature"]] = want.get(rec["signature"], 0) + 1
    assert got == want


def test_landing_health_rows_add_up(spark, data_dir):
    raw = Tables(spark, data_dir).api_responses
    h = landing.landing_health_job(spark, data_dir).collect()
    assert sum(r.rows for r in h) == raw.count()
    for r in h:
        assert r.redelivered == r.rows - r.responses
        assert r.failed + r.unparsable <= r.responses


def test_catalog_merge_keeps_stored_rows_and_adds_new_symbols(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    new = ingest.ingest_catalog_job(spark, data_dir, str(tmp_path))
    assert new.count() >= t.nfts.count()
    assert new.select("nft_id").distinct().count() == new.count()
    syms = new.where("nft_symbol IS NOT NULL").groupBy("nft_symbol").count()
    assert syms.where("count > 1").count() == 0
    replay_dir = str(tmp_path / "replay")
    batch = merge.ordered_catalog_batch(t.api_responses)
    again = merge.merge_catalog(batch, new)
    assert again.count() == new.count()
    del replay_dir
    assert feeds.SALE_TYPE == "buyNow"
    assert decimal.Decimal("1") == 1


def _norm_fill(v):
    import datetime as dt
    if v is None:
        return None
    try:
        import pandas as pd
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def test_catalog_ingest_matches_sequential_upsert(spark, data_dir, tmp_path):
    state, refused = models.catalog_merge(data_dir)
    new = ingest.ingest_catalog_job(spark, data_dir, str(tmp_path))
    got = {r.nft_symbol: r for r in new.where("nft_symbol IS NOT NULL").collect()}
    assert set(got) == set(state)
    for sym, want in state.items():
        row = got[sym]
        assert row.nft_id == want["nft_id"], sym
        for k in models.FILL:
            assert _norm_fill(row[k]) == _norm_fill(want[k]), (sym, k, row[k], want[k])
    rej = {(r.precedence, r.reason) for r in landing.upsert_collections_job(
        spark, data_dir).collect()}
    assert rej == refused


def test_discord_registration_and_flags_match_sequential_client(spark, data_dir, tmp_path):
    from mintwatch.plans import maintenance
    created, failed = models.discord_outcomes(data_dir)
    got = {(r.discord_id, r.nft_symbol, r.guild_id) for r in
           maintenance.register_discord_accounts_job(spark, data_dir,
                                                     str(tmp_path / "a")).collect()}
    assert got == created
    nfts = models.table(data_dir, "nfts")
    flags = {r.nft_id: r.discord_invalid for r in
             maintenance.flag_invalid_discords_job(spark, data_dir, str(tmp_path / "b")).collect()}
    for r in nfts.to_dict("records"):
        hit = r["nft_symbol"] is not None and r["nft_symbol"] in failed
        want = True if hit else r["discord_invalid"]
        want = None if want is None or (isinstance(want, float) and math.isnan(want)) else want
        assert flags[r["nft_id"]] == want, r["nft_symbol"]


def test_resolve_account_ids_counts_owned_accounts(spark, data_dir):
    stored = models.table(data_dir, "discord")
    counts = stored.nft_symbol.value_counts().to_dict()
    for r in landing.resolve_account_ids_job(spark, data_dir).collect():
        n = counts.get(r.nft_symbol, 0)
        assert r.matches == n
        assert r.resolved == (n == 1)
        if n == 1:
            assert r.discord_id == int(stored[stored.nft_symbol == r.nft_symbol].discord_id.iloc[0])


def test_ingest_discord_rows_match_model(spark, data_dir, tmp_path):
    created, _ = models.discord_outcomes(data_dir)
    stored = models.table(data_dir, "discord")
    owned: dict = {}
    for r in stored.to_dict("records"):
        owned.setdefault(r["nft_symbol"], []).append(r["discord_id"])
    for i, sym, _ in created:
        owned.setdefault(sym, []).append(i)
    want = set()
    for r in models.responses(data_dir, "discord"):
        obj = models._parse_object(r["body"]) if r["ok"] else None
        guild = obj.get("guild") if obj else None
        if not isinstance(guild, dict) or models._whole(guild.get("id")) is None:
            continue
        ids = owned.get(r["request_key"], []) if r["request_key"] is not None else []
        if len(ids) == 1:
            want.add((ids[0], r["request_key"], obj.get("approximate_member_count"),
                      r["request_seq"]))
    got = {(r.discord_id, r.nft_symbol, r.approximate_member_count, r.ingest_seq) for r in
           ingest.ingest_discord_job(spark, data_dir, str(tmp_path)).collect()}
    assert got == want


def test_ingest_twitter_rows_match_model(spark, data_dir, tmp_path):
    links: dict = {}
    for r in models.table(data_dir, "twitter_nfts").to_dict("records"):
        links.setdefault(r["nft_symbol"], []).append(r["twitter_id"])
    for i, sym, _ in models.twitter_registrations(data_dir):
        links.setdefault(sym, []).append(i)
    want = set()
    for r in models.responses(data_dir, "twitter"):
        recs = models.parse_array(r["body"]) if r["ok"] else None
        if not recs or r["request_key"] is None:
            continue
        ids = links.get(r["request_key"], [])
        if len(ids) == 1:
            want.add((ids[0], recs[0].get("followers_count"), r["request_seq"]))
    got = {(r.twitter_id, r.followers_count, r.ingest_seq) for r in
           ingest.ingest_twitter_job(spark, data_dir, str(tmp_path)).collect()}
    assert got == want


def test_conflicting_sale_keys_match_model(spark, data_dir):
    stored = models.table(data_dir, "nft_activity")
    stored = stored[stored.type == "buyNow"]
    syms: dict = {}
    stored_sym = {}
    for sig, sym in zip(stored.signature, stored.nft_symbol):
        if sig is not None:
            stored_sym[sig] = sym
            if sym is not None:
                syms.setdefault(sig, set()).add(sym)
    seen: dict = {}
    raw = models.table(data_dir, "api_responses")
    for r in raw[(raw.feed == "activity") & (raw.ok)].to_dict("records"):
        for rec in models.parse_array(r["body"]) or []:
            sig = rec.get("signature")
            if rec.get("type") != "buyNow" or sig is None:
                continue
            seen[sig] = seen.get(sig, 0) + 1
            if rec.get("collection") is not None:
                syms.setdefault(sig, set()).add(rec["collection"])
    want = {sig: (tuple(sorted(s)), stored_sym.get(sig), seen.get(sig, 0))
            for sig, s in syms.items() if len(s) >= 2}
    got = {r.signature: (tuple(r.symbols), r.stored_symbol, r.sightings)
           for r in landing.conflicting_sale_keys_job(spark, data_dir).collect()}
    assert got == want


def test_match_twitter_accounts_match_model(spark, data_dir):
    tw = models.table(data_dir, "twitter")
    syms, rids = set(tw.nft_symbol.dropna()), set(tw.remote_id.dropna())
    want = set()
    for r in models.responses(data_dir, "twitter"):
        recs = models.parse_array(r["body"]) if r["ok"] else None
        if not recs:
            continue
        rid = recs[0].get("id")
        rid = None if rid is None else str(rid)
        by_sym = r["request_key"] is not None and r["request_key"] in syms
        by_rid = rid is not None and rid in rids
        want.add((r["run_id"], r["request_seq"], r["request_key"], rid, by_sym, by_rid,
                  by_sym or by_rid))
    got = {tuple(r) for r in landing.match_twitter_accounts_job(spark, data_dir).collect()}
    assert got == want


def test_populate_run_final_state_matches_models(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    out = {r.table_name: r.rows for r in ingest.populate_run(spark, d, str(tmp_path)).collect()}
    state, _ = models.catalog_merge(d)
    nfts = models.table(d, "nfts")
    assert out["nfts"] == len(nfts[nfts.nft_symbol.isna()]) + len(state)
    created, _ = models.discord_outcomes(d)
    assert out["discord"] == len(models.table(d, "discord")) + len(created)
    inserted = sum(1 for o in models.sale_outcomes(d) if o[3] == "inserted")
    assert out["nft_activity"] == len(models.table(d, "nft_activity")) + inserted
