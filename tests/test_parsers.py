"""Readers and cleaners of landed responses against json.loads."""

import datetime as dt
import decimal
import os

import pytest

import models
from mintwatch.plans import ingest, landing


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _v(x):
    if isinstance(x, decimal.Decimal):
        return x.quantize(models.Q9)
    if isinstance(x, float):
        return decimal.Decimal(repr(x)).quantize(models.Q9)
    if isinstance(x, dt.datetime):
        if x.tzinfo is None:
            x = x.replace(tzinfo=dt.timezone.utc)
        return round(x.timestamp())
    if isinstance(x, list):
        return tuple(x)
    return x


def _records(data_dir, feed):
    for r in models.responses(data_dir, feed):
        recs = models.parse_array(r["body"]) if r["ok"] else None
        for pos, rec in enumerate(recs or []):
            yield r, pos, rec


def _got(df, key, cols):
    return {tuple(getattr(r, k) for k in key): tuple(_v(r[c]) for c in cols)
            for r in df.collect()}


def test_read_collections(spark, data_dir):
    cols = ["symbol", "name", "description", "image", "twitter", "discord", "website",
            "categories"]
    want = {(r["run_id"], r["request_seq"], pos): tuple(_v(rec.get(c)) for c in cols)
            for r, pos, rec in _records(data_dir, "collections")}
    got = _got(landing.read_collections_job(spark, data_dir),
               ["run_id", "request_seq", "position"], cols)
    assert got == want


def test_read_launchpad(spark, data_dir):
    src = ["symbol", "name", "description", "featured", "image", "price", "size",
           "launchDatetime"]
    cols = src[:-1] + ["launch_datetime"]
    want = {(r["run_id"], r["request_seq"], pos): tuple(_v(rec.get(c)) for c in src)
            for r, pos, rec in _records(data_dir, "launchpad")}
    got = _got(landing.read_launchpad_job(spark, data_dir),
               ["run_id", "request_seq", "position"], cols)
    assert got == want


def test_read_drops_and_normalize(spark, data_dir):
    want, norm = {}, {}
    for r, pos, rec in _records(data_dir, "drops"):
        links = rec.get("links") or {}
        assets = rec.get("assets") or {}
        k = (r["run_id"], r["request_seq"], pos)
        want[k] = (rec.get("name"), rec.get("symbol"), links.get("twitter"),
                   links.get("discord"), assets.get("profileImage"), rec.get("launchDate"))
        d = models._iso(rec.get("launchDate"))
        norm[k] = (rec.get("symbol"), links.get("twitter") or None, links.get("discord") or None,
                   None if d is None else round(d.timestamp()))
    got = _got(landing.read_drops_job(spark, data_dir), ["run_id", "request_seq", "position"],
               ["name", "symbol", "twitter", "discord", "profile_image", "launch_date"])
    assert got == want
    got = _got(landing.normalize_drops_job(spark, data_dir),
               ["run_id", "request_seq", "position"],
               ["nft_symbol", "twitter", "discord", "mint_date"])
    assert got == norm


def test_read_market_stats(spark, data_dir):
    src = ["symbol", "floorPrice", "listedCount", "avgPrice24hr", "volumeAll"]
    want = {}
    for r in models.responses(data_dir, "market"):
        obj = models._parse_object(r["body"]) if r["ok"] else None
        if obj is not None:
            want[(r["run_id"], r["request_seq"])] = (r["request_key"],) + tuple(
                _v(obj.get(c)) for c in src)
    got = _got(landing.read_market_stats_job(spark, data_dir), ["run_id", "request_seq"],
               ["request_key", "symbol", "floor_price", "listed_count", "avg_price_24hr",
                "volume_all"])
    assert got == want


def test_ingest_market_zero_is_null(spark, data_dir, tmp_path):
    known = set(models.table(data_dir, "nfts").nft_symbol.dropna())
    want = {}
    for r in models.responses(data_dir, "market"):
        obj = models._parse_object(r["body"]) if r["ok"] else None
        if obj is None or r["request_key"] not in known:
            continue
        vals = tuple(None if obj.get(c) in (None, 0) else _v(obj.get(c))
                     for c in ("floorPrice", "listedCount", "avgPrice24hr", "volumeAll"))
        want[(r["request_seq"],)] = (r["request_key"],) + vals
    got = _got(ingest.ingest_market_job(spark, data_dir, str(tmp_path)), ["ingest_seq"],
               ["nft_symbol", "floor_price", "listed_count", "average_24h_price",
                "total_volume"])
    assert got == want


def test_read_discord_invites_and_flatten(spark, data_dir):
    want, flat = {}, {}
    for r in models.responses(data_dir, "discord"):
        obj = models._parse_object(r["body"]) if r["ok"] else None
        if obj is None:
            continue
        g = obj.get("guild")
        gd = g if isinstance(g, dict) else {}
        k = (r["run_id"], r["request_seq"])
        want[k] = (obj.get("code"), g is not None, models._whole(gd.get("id")),
                   gd.get("name"), obj.get("approximate_member_count"))
        if g is not None:
            flat[k] = (r["request_key"], models._whole(gd.get("id")), gd.get("icon"),
                       gd.get("premium_subscription_count"))
    got = _got(landing.read_discord_invites_job(spark, data_dir), ["run_id", "request_seq"],
               ["code", "has_guild", "guild_id", "guild_name", "approximate_member_count"])
    assert got == want
    got = _got(landing.flatten_discord_job(spark, data_dir), ["run_id", "request_seq"],
               ["nft_symbol", "guild_id", "icon", "premium_subscription_count"])
    assert got == flat


def test_read_twitter_profiles(spark, data_dir):
    want = {}
    for r in models.responses(data_dir, "twitter"):
        recs = models.parse_array(r["body"]) if r["ok"] else None
        if recs:
            p = recs[0]
            want[(r["run_id"], r["request_seq"])] = (
                None if p.get("id") is None else str(p.get("id")), p.get("screen_name"),
                p.get("followers_count"), p.get("formatted_followers_count"))
    got = _got(landing.read_twitter_profiles_job(spark, data_dir), ["run_id", "request_seq"],
               ["remote_id", "screen_name", "followers_count", "formatted_followers_count"])
    assert got == want


def test_union_catalog_feeds_precedence(spark, data_dir):
    want = {prec: (feed, rec["nft_symbol"], rec["name"])
            for prec, feed, rec in models.catalog_records(data_dir)}
    got = _got(landing.union_catalog_feeds_job(spark, data_dir), ["precedence"],
               ["feed", "nft_symbol", "name"])
    assert {k[0]: v for k, v in got.items()} == want


def test_export_counts_add_up(spark, data_dir, tmp_path):
    out = ingest.export_partitioned_facts(spark, data_dir, str(tmp_path)).collect()
    for name in ("nft_market", "discord_stats", "twitter_stats", "nft_activity"):
        assert sum(r.rows for r in out if r.table_name == name) == len(
            models.table(data_dir, name))
    again = ingest.export_partitioned_facts(spark, data_dir, str(tmp_path)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, out), key=str)


def test_normalize_launchpad_collections_and_dates(spark, data_dir):
    lp, dates = {}, {}
    for r, pos, rec in _records(data_dir, "launchpad"):
        d = models._iso(rec.get("launchDatetime"))
        k = (r["run_id"], r["request_seq"], pos)
        lp[k] = (rec.get("symbol"), rec.get("size"), _v(rec.get("price")),
                 None if d is None else round(d.timestamp()))
        dates[("launchpad",) + k] = (rec.get("launchDatetime"), lp[k][3])
    for r, pos, rec in _records(data_dir, "drops"):
        d = models._iso(rec.get("launchDate"))
        dates[("drops", r["run_id"], r["request_seq"], pos)] = (
            rec.get("launchDate"), None if d is None else round(d.timestamp()))
    got = _got(landing.normalize_launchpad_job(spark, data_dir),
               ["run_id", "request_seq", "position"],
               ["nft_symbol", "mint_size", "mint_price", "mint_date"])
    assert got == lp
    got = _got(landing.parse_launch_dates_job(spark, data_dir),
               ["feed", "run_id", "request_seq", "position"], ["date_text", "mint_date"])
    assert got == dates
    col = {(r["run_id"], r["request_seq"], pos): (rec.get("symbol"), rec.get("twitter") or None,
                                                  rec.get("discord") or None)
           for r, pos, rec in _records(data_dir, "collections")}
    got = _got(landing.normalize_collections_job(spark, data_dir),
               ["run_id", "request_seq", "position"], ["nft_symbol", "twitter", "discord"])
    assert got == col
