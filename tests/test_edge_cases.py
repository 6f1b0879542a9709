"""Hand-built rows for the boundary rules: prefixes, NULL ordering, cutoffs,
paging stops, first-come claims. All rows here are made up for the tests."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from mintwatch.operators import market, merge, refresh, sales, snapshots
from mintwatch.schemas import TABLES
from mintwatch.sources import landing

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 31, tzinfo=UTC)


def test_prefix_removal_is_first_occurrence_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("https://discord.com/invite/abc",), ("http://discord.gg/abc",),
         ("https://discord.gg/x https://discord.gg/y",), ("HTTPS://DISCORD.GG/abc",),
         ("https://twitter.com/abc?s=20",), ("https://www.twitter.com/https://twitter.com/z",)],
        "u string")
    rows = df.select(refresh.invite_code(F.col("u")).alias("c"),
                     refresh.twitter_handle(F.col("u")).alias("h")).collect()
    assert rows[0].c == "abc"
    assert rows[1].c == "http://discord.gg/abc"
    assert rows[2].c == "x https://discord.gg/y"
    assert rows[3].c == "HTTPS://DISCORD.GG/abc"
    assert rows[4].h == "abc?s=20"
    assert rows[5].h == "z"


def test_latest_prefers_null_time_and_earliest_skips_it(spark):
    t = [(1, dt.datetime(2024, 1, 1, 10, tzinfo=UTC), 1), (1, dt.datetime(2024, 1, 1, 11,
                                                                          tzinfo=UTC), 2),
         (1, None, 3), (2, dt.datetime(2024, 1, 1, 10, tzinfo=UTC), 5),
         (2, dt.datetime(2024, 1, 1, 10, tzinfo=UTC), 4)]
    df = spark.createDataFrame(t, "k int, created_at timestamp, ingest_seq int")
    latest = {r.k: r.ingest_seq for r in snapshots.latest_snapshot(df, "k").collect()}
    earliest = {r.k: r.ingest_seq for r in snapshots.earliest_snapshot(df, "k").collect()}
    assert latest == {1: 3, 2: 5}
    assert earliest == {1: 1, 2: 4}


def test_listed_ratio_and_scaling(spark):
    df = spark.createDataFrame([(50, 200, 2_500_000_000), (0, 200, 0), (50, 0, None)],
                               "l bigint, s bigint, f bigint")
    rows = df.select(market.ratio_or_null(F.col("l"), F.col("s")).alias("r"),
                     market.lamports_to_sol(F.col("f")).alias("sol")).collect()
    assert [r.r for r in rows] == [0.25, None, None]
    assert rows[0].sol == 2.5


def _activity(spark, rows):
    full = [(i + 1, f"sig{i}", t, None, None, "c1", None, bt, b, None, s, None,
             None if p is None else decimal.Decimal(p), None, None)
            for i, (t, bt, b, s, p) in enumerate(rows)]
    return spark.createDataFrame(full, TABLES["nft_activity"])


def test_sales_windows_split_at_the_cutoff(spark):
    cut = int(AS_OF.timestamp()) - 72 * 3600
    a = _activity(spark, [("buyNow", cut - 3600, "b", "s", 2), ("buyNow", cut, "b", "s", 4),
                          ("buyNow", cut + 3600, "b", "s", None), ("buyNow", None, "b", "s", 1),
                          ("buyNow", cut - 1, None, "s", 1), ("bid", cut - 1, "b", "s", 1)])
    older = sales.sales_by_collection(a, AS_OF, 72, "older").collect()
    recent = sales.sales_by_collection(a, AS_OF, 72, "recent").collect()
    assert [(r.total_72h_sales, r.avg_price) for r in older] == [(1, 2.0)]
    assert [(r.total_72h_sales, r.avg_price) for r in recent] == [(2, 4.0)]


def test_refresh_cutoff_is_strict_and_never_polled_is_due(spark):
    nfts = spark.createDataFrame(
        [(1, "a", "https://discord.gg/a", False), (2, "b", "https://discord.gg/b", False),
         (3, "c", "undefined", False), (4, "d", "https://discord.gg/d", None),
         (5, "e", "https://discord.gg/e", False), (6, "f", "https://discord.gg/f", False)],
        "nft_id bigint, nft_symbol string, discord string, discord_invalid boolean")
    three = AS_OF - dt.timedelta(hours=3)
    stats = spark.createDataFrame(
        [(1, "a", three, 1), (2, "b", three + dt.timedelta(seconds=1), 2), (6, "f", None, 3)],
        "discord_id bigint, nft_symbol string, created_at timestamp, ingest_seq bigint")
    due = {r.nft_symbol for r in refresh.plan_discord_refresh(nfts, stats, AS_OF, 3).collect()}
    assert due == {"a", "e"}


def _raw(spark, rows):
    return spark.createDataFrame(
        [(feed, run, key, seq, off, ok, dt.datetime(2024, 1, 30, tzinfo=UTC), body)
         for feed, run, key, seq, off, ok, body in rows], TABLES["api_responses"])


def _page(n, start=0):
    return json.dumps([{"signature": f"s{start + i}", "type": "buyNow"} for i in range(n)])


def test_paging_stops_after_short_page_and_before_failed_page(spark):
    raw = _raw(spark, [
        ("activity", 1, "k", 1, 0, True, _page(500)), ("activity", 1, "k", 2, 500, True,
                                                        _page(3, 500)),
        ("activity", 1, "k", 3, 1000, True, _page(500, 1000)),
        ("activity", 1, "m", 4, 0, True, _page(500)), ("activity", 1, "m", 5, 500, False, "oops"),
        ("activity", 1, "m", 6, 1000, True, _page(500, 1000)),
        ("activity", 1, "n", 7, 0, True, "[{\"signature\": \"x\""),
        ("activity", 1, "n", 8, 500, True, _page(2))])
    pages = landing.activity_pages(raw)
    got = {r.request_key: r.n for r in pages.groupBy("request_key").agg(
        F.sum("page_len").alias("n")).collect()}
    assert got == {"k": 503, "m": 500}


def _profiles(rid):
    return json.dumps([{"id": rid, "screen_name": "x"}])


def test_two_key_first_claims(spark):
    twitter = spark.createDataFrame([], TABLES["twitter"])
    raw = _raw(spark, [("twitter", 1, "A", 1, 0, True, _profiles("r1")),
                       ("twitter", 1, "B", 2, 0, True, _profiles("r1")),
                       ("twitter", 1, "B", 3, 0, True, _profiles("r2")),
                       ("twitter", 1, "C", 4, 0, True, "[]")])
    got = {(r.nft_symbol, r.remote_id) for r in
           merge.register_twitter_accounts(spark, raw, twitter).collect()}
    assert got == {("A", "r1"), ("B", "r2")}


def test_clusters_join_a_long_chain(spark):
    from mintwatch.operators import links
    from mintwatch.schemas import TABLES
    n = 250
    cols = [f.name for f in TABLES["nfts"].fields]
    rows = []
    # The two smallest symbols sit at opposite ends of the chain.
    names = ["s000", *(f"s{i:03d}" for i in range(2, n)), "s001"]
    for i in range(n):
        r = dict.fromkeys(cols)
        r.update(nft_id=i, nft_symbol=names[i], discord=f"d{i // 2}",
                 twitter=f"t{(i + 1) // 2}")
        rows.append(tuple(r[c] for c in cols))
    rows.append(tuple(dict(dict.fromkeys(cols), nft_id=99, nft_symbol="lone",
                           discord="undefined", twitter="")[c] for c in cols))
    nfts = spark.createDataFrame(rows, TABLES["nfts"])
    empty_d = spark.createDataFrame([], TABLES["discord_nfts"])
    empty_t = spark.createDataFrame([], TABLES["twitter_nfts"])
    got = {r.nft_symbol: (r.cluster, r.cluster_size)
           for r in links.collection_clusters(nfts, empty_d, empty_t).collect()}
    assert got["lone"] == ("lone", 1)
    assert all(got[f"s{i:03d}"] == ("s000", n) for i in range(n))


def test_duplicate_keys_report_all_but_one_row(spark):
    from mintwatch.operators import quality
    cols = [f.name for f in TABLES["nfts"].fields]

    def row(i, sym):
        return tuple(dict(dict.fromkeys(cols), nft_id=i, nft_symbol=sym)[c] for c in cols)

    nfts = spark.createDataFrame([row(1, "a"), row(1, "a"), row(1, "a"), row(2, "a"),
                                  row(3, "b"), row(4, None), row(5, None)], TABLES["nfts"])
    empty = {n: spark.createDataFrame([], TABLES[n]) for n in
             ["discord", "discord_nfts", "discord_stats", "twitter", "twitter_nfts",
              "twitter_stats", "nft_market", "nft_activity"]}
    out = quality.violations(dict(empty, nfts=nfts)).collect()
    got = sorted((r.row_ref, r.reason) for r in out)
    assert got == sorted([("1", "unique"), ("1", "unique"),
                          ("1", "unique"), ("1", "unique"), ("2", "unique")])


def test_time_without_a_date_is_no_instant(spark):
    from pyspark.sql import functions as F

    from mintwatch.functions.columns import iso_instant
    texts = ["T16:20:00Z", "16:20", "TBA", "2024-01-05", "2024-01-05T16:20:00Z"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        iso_instant(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in got] == [False, False, False, True, True]


def test_repeats_take_the_time_of_their_sighting(spark):
    import datetime as dt

    from mintwatch.operators import merge
    cols = [f.name for f in TABLES["nft_activity"].fields]
    late, seen = dt.datetime(2025, 1, 1), dt.datetime(2024, 1, 31)
    log = spark.createDataFrame([tuple(dict(dict.fromkeys(cols), activity_id=i, signature=s,
                                            type="buyNow", updated_at=late)[c] for c in cols)
                                 for i, s in enumerate("ab")], TABLES["nft_activity"])
    sightings = spark.createDataFrame([("a", "buyNow", seen)],
                                      "signature string, type string, seen_at timestamp")
    got = {r.signature: r.updated_at for r in merge.apply_sightings(log, sightings).collect()}
    assert got == {"a": seen, "b": late}


def test_replayed_snapshots_are_not_stored_again(spark):
    from mintwatch.operators import merge
    schema = "discord_id long, created_at timestamp, ingest_seq long, run string"
    rows = spark.createDataFrame([(1, None, 5, "x"), (2, None, 6, "x")], schema)
    series = rows.where("discord_id = 1").drop("run")
    assert [r.discord_id for r in merge.not_stored(rows, series, "discord_id").collect()] == [2]


def test_only_redelivered_bodies_are_aggregated(spark, data_root):
    import os

    from mintwatch.sources import landing
    raw = spark.read.parquet(os.path.join(data_root, "odd", "api_responses.parquet"))
    for feed in ("market", "activity"):
        own = raw.where(raw.feed == feed)
        first = {}
        for r in own.collect():
            key = (r.run_id, r.request_seq)
            if key not in first or r.fetched_at < first[key]:
                first[key] = r.fetched_at
        got = landing.responses(raw, feed).select("run_id", "request_seq", "fetched_at").collect()
        assert len(got) == len(first)
        assert {(r.run_id, r.request_seq): r.fetched_at for r in got} == first


def test_dates_without_a_time_are_utc_in_any_session(spark):
    from mintwatch.functions.columns import iso_instant
    texts = {"2024-02-03": 1706918400, "2024-02-03T10:00:00-03": 1706965200,
             "2024-02-03 10:00:00": 1706954400, "2024-02-03T10:00:00Z": 1706954400, "TBA": None}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        got = {r.t: r.s for r in rows.select("t", F.unix_seconds(iso_instant(F.col("t"))).alias("s"))
               .collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == texts


def test_numbers_follow_the_order_of_groups_across_partitions(spark):
    from mintwatch.operators import feeds
    keys = [(run, seq, pos) for run in (None, "a", "b") for seq in range(90) for pos in range(seq % 4)]
    rows = spark.createDataFrame(keys[::-1], "run string, seq int, pos int").na.fill("", ["run"])
    numbered = feeds.sequence_numbers(rows, ["run", "seq"], ["pos"], "n", start=10)
    got = {(r.run or None, r.seq, r.pos): r.n for r in numbered.collect()}
    assert got == {key: i for i, key in enumerate(keys, 11)}
    assert feeds.sequence_numbers(rows.limit(0), ["run", "seq"], ["pos"], "n").count() == 0


def test_each_row_is_accepted_or_rejected(spark, data_root, tmp_path):
    import os

    from mintwatch.operators import quality
    from mintwatch.plans import maintenance
    from mintwatch.sources.tables import Tables
    folder = os.path.join(data_root, "odd")
    found = maintenance.validate_tables_job(spark, folder, str(tmp_path))
    accepted = {}
    for name in quality.CHECKED:
        table = Tables(spark, folder)[name]
        rows = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        accepted[name] = rows.where("accepted = 'true'").select(*table.columns)
        refused = rows.where("accepted = 'false'")
        assert accepted[name].count() + refused.count() == table.count()
        assert refused.where("size(reasons) = 0").count() == 0
        assert (refused.selectExpr("coalesce(sum(size(reasons)), 0)").first()[0]
                == found.where(found.table_name == name).count())
    again = quality.violations(accepted).where("reason <> 'foreign_key'")
    assert again.count() == 0
