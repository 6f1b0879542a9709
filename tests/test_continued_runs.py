"""Runs that start from the last commit: landings in turn, stops, replays and days."""

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mintwatch.operators import market
from mintwatch.operators.snapshots import latest_snapshot
from mintwatch.plans import ingest, reports
from mintwatch.session import AS_OF
from mintwatch.sources.state import ALL_TABLES, SALE_SIGHTINGS, SERIES, State


@pytest.fixture()
def landing(data_root, tmp_path):
    """The tables with a landing folder that holds the first run only, and the rest of it."""
    folder = tmp_path / "data"
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    whole = pq.read_table(folder / "api_responses.parquet")
    os.chmod(folder, 0o755)
    (folder / "api_responses.parquet").rename(tmp_path / "whole.parquet")
    landed = folder / "api_responses.parquet"
    landed.mkdir()
    first = pc.min(whole["run_id"]).as_py()
    pq.write_table(whole.filter(pc.equal(whole["run_id"], first)), landed / "0.parquet")
    return str(folder), landed, whole, whole.filter(pc.greater(whole["run_id"], first))


def _tables(state):
    return {name: sorted(map(str, state[name].collect())) for name in ALL_TABLES} | {
        "log": sorted(map(str, ingest.sales_log(state).collect()))}


def test_two_landings_in_turn_equal_one_and_replays_change_nothing(spark, landing, tmp_path):
    data, landed, whole, rest = landing
    store, one = str(tmp_path / "store"), str(tmp_path / "one")
    ingest.continue_populate(spark, data, store)
    pq.write_table(rest, landed / "1.parquet")
    counts = {r.table_name: r.rows for r in ingest.continue_populate(spark, data, store).collect()}
    state = State.last_committed(spark, data, store)
    got = _tables(state)
    assert state.version == 2 and counts == {name: len(got[name]) for name in ALL_TABLES}

    at_once = State(spark, data, one)
    ingest.run_modes(at_once, spark.read.parquet(str(landed)), one)
    assert got == _tables(at_once)

    pq.write_table(whole, landed / "again.parquet")
    ingest.continue_populate(spark, data, store)
    assert _tables(State.last_committed(spark, data, store)) == got


def test_a_stopped_run_leaves_the_last_commit(spark, landing, tmp_path, monkeypatch):
    data, landed, _, rest = landing
    store = str(tmp_path / "store")
    ingest.continue_populate(spark, data, store)
    before = _tables(State.last_committed(spark, data, store))
    pq.write_table(rest, landed / "1.parquet")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "ingest_activity", stop)
        with pytest.raises(Exception, match="stopped"):
            ingest.continue_populate(spark, data, store)
    assert _tables(State.last_committed(spark, data, store)) == before
    ingest.continue_populate(spark, data, store)
    done = State.last_committed(spark, data, store)
    assert done.version == 2 and done["nft_activity"].count() > len(before["nft_activity"])


def test_recent_days_are_read_alone(spark, data_root, tmp_path):
    state = State(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    series = state["nft_market"].where("created_at IS NOT NULL").limit(40)
    state.append("nft_market", series, F.to_date("created_at"))
    state.append("nft_market", series.withColumn("created_at", F.lit(None).cast("timestamp")),
                 F.lit(None).cast("date"))
    state.commit()
    read = State.last_committed(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    since = AS_OF - dt.timedelta(days=3)
    recent = read.since("nft_market", since)
    assert "PartitionFilters: [isnull(day" in recent._jdf.queryExecution().toString() or \
        "PartitionFilters: [(isnull(day" in recent._jdf.queryExecution().toString()
    fresh = F.col("created_at").isNull() | (F.col("created_at") >= F.lit(since))
    assert recent.where(fresh).count() == read["nft_market"].where(fresh).count()
    assert recent.count() < read["nft_market"].count()


def test_newest_rows_follow_the_series(spark, data_root, tmp_path):
    data, store = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for shift in ("INTERVAL 2 DAYS", "-INTERVAL 900 DAYS", "INTERVAL 1 DAY", "NULL"):
        state = State.last_committed(spark, data, store)
        for name in SERIES:
            rows = State(spark, data, store)[name].where(F.col("ingest_seq") % 3 == 0)
            state.extend(name, rows.withColumn(
                "created_at", F.expr(f"created_at + {shift}").cast("timestamp")).withColumn(
                "ingest_seq", F.col("ingest_seq") + 10 ** 6 * (state.version + 1)))
        state.commit()
        state = State.last_committed(spark, data, store)
        for name, key in SERIES.items():
            assert sorted(map(str, state.latest(name).collect())) == sorted(
                map(str, latest_snapshot(state[name], key).collect()))
    now = reports.current_overview(spark, data, store)
    assert "added=" not in " ".join(f for f in now.inputFiles() if "_stats" in f or "market" in f)
    whole = market.collection_overview(*(state[name] for name in (
        "nfts", "nft_market", "discord_nfts", "discord_stats", "twitter_nfts", "twitter_stats")))
    assert sorted(map(str, now.collect())) == sorted(map(str, whole.collect()))


def test_compaction_changes_files_only(spark, data_root, tmp_path):
    data, store = os.path.join(data_root, "sf0.001"), str(tmp_path)
    sales = State(spark, data, store)["nft_activity"]
    for turn in range(3):
        state = State.last_committed(spark, data, store)
        # Sales of the first run again under other signatures, some without a time.
        more = sales.limit(50).withColumn("signature", F.concat("signature", F.lit(f"-{turn}")))
        day = F.when(F.lit(turn < 2), F.to_date(F.timestamp_seconds("blocktime")))
        state.append("nft_activity", more, day)
        seen = sales.orderBy("signature").limit(5).unionByName(more.orderBy("signature").limit(2))
        state.append(SALE_SIGHTINGS, seen.select("signature", "type", F.lit(
            dt.datetime(2024, 2, 1 + turn)).alias("seen_at")))
        state.extend("nft_market", state["nft_market"].limit(9))
        state.append("discord_nfts", state["discord_nfts"].limit(2))
        state.commit()
    state = State.last_committed(spark, data, store)
    before = _tables(state)
    counts = {r.table_name: r.rows for r in ingest.compact_tables(spark, data, store).collect()}
    after = State.last_committed(spark, data, store)
    assert after.version == 4 and _tables(after)["log"] == before["log"]
    assert {k: v for k, v in _tables(after).items() if k not in ("log", "nft_activity")} == {
        k: v for k, v in before.items() if k not in ("log", "nft_activity")}
    assert counts == {name: len(before[name]) for name in ALL_TABLES}
    assert "Join" not in ingest.sales_log(after)._jdf.queryExecution().toString()
    for name in after.added:
        assert all(len(folders) == 1 for folders in after._folders_by_day(name).values())
    # A second call finds nothing to join, and an older commit can still be read.
    ingest.compact_tables(spark, data, store)
    assert State.last_committed(spark, data, store).added == after.added
    assert _tables(state) == before
