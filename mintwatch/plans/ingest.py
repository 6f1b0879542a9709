"""Incremental ingest jobs: merge landings of API responses into the stored
tables, and the runs that chain all of them.

Each job reads the tables of a ``State``, appends its new rows to it by day (the
catalog, which also changes stored rows, gets a new version) and writes rejects
to a folder. Replaying a landing changes nothing, because every merge recognises
the records it has already applied. ``continue_populate`` commits what a run did
and starts the next one from there.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.functions.columns import utc_day, utc_day_of_epoch
from mintwatch.operators import merge, refresh
from mintwatch.schemas import TABLES, column_names
from mintwatch.session import AS_OF, scratch_path, stored
from mintwatch.sources import landing
from mintwatch.sources.files import file_stream, run_available
from mintwatch.sources.state import (SALE_SIGHTINGS, USED_RESPONSES, State, row_counts)
from mintwatch.sources.tables import read_table, table_path, write_table

def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or scratch_path(spark, label)


def _rejects(responses: DataFrame, feed: str) -> DataFrame:
    return landing.rejects(responses, feed).select("feed", "run_id", "request_seq", "request_key",
                                                   "reason")


def ingest_catalog(state: State, raw: DataFrame, root: str,
                   as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Merge drops, launchpad and collections responses into a new catalog."""
    batch = merge.ordered_catalog_batch(raw)
    batch = _persist(state.spark, batch, root, "catalog_batch")
    nfts = state["nfts"]
    refused = merge.upsert_collections_rejects(batch, nfts).select(
        "feed", F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("bigint").alias("request_seq"), "nft_symbol", "reason",
        "precedence")
    resp = landing.responses(raw, ["drops", "launchpad", "collections"])
    bad = None
    for feed in ("drops", "launchpad", "collections"):
        r = _rejects(resp.where(F.col("feed") == feed), feed).select(
            "feed", "run_id", "request_seq", F.col("request_key").alias("nft_symbol"), "reason",
            F.lit(None).cast("bigint").alias("precedence"))
        bad = r if bad is None else bad.unionByName(r)
    write_table(bad.unionByName(refused), root, "catalog_rejects")
    return state.put("nfts", merge.merge_catalog(batch, nfts, as_of))


def _persist(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    path = os.path.join(root, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_discord(state: State, raw: DataFrame, root: str, as_of: _dt.datetime = AS_OF,
                   hours: float = 3) -> DataFrame:
    """Merge invite responses: accounts, links, snapshots, flags and the next plan."""
    new = state.append("discord", merge.register_discord_accounts(raw, state["discord"]))
    state.append("discord_nfts", new.select("discord_id", "nft_symbol"))
    rows, rej = merge.discord_snapshots(raw, state["discord"])
    state.extend("discord_stats", merge.not_stored(rows, state["discord_stats"], "discord_id"))
    fails = merge.discord_failures(raw, state["discord"])
    write_table(fails.unionByName(rej.select("nft_symbol", "reason", "run_id", "request_seq")),
                root, "discord_rejects")
    flags = merge.flag_invalid_discords(raw, state["nfts"], state["discord"])
    cols = column_names("nfts")
    catalog = (state["nfts"].drop("discord_invalid")
               .join(flags.select("nft_id", F.col("discord_invalid")).dropDuplicates(["nft_id"]),
                     "nft_id", "left").select(*cols))
    state.put("nfts", catalog)
    recent = state.since("discord_stats", as_of - _dt.timedelta(hours=hours))
    write_table(refresh.plan_discord_refresh(state["nfts"], recent, as_of, hours), root,
                "discord_refresh")
    return rows


def ingest_twitter(state: State, raw: DataFrame, root: str, as_of: _dt.datetime = AS_OF,
                   hours: float = 3) -> DataFrame:
    """Merge profile responses: accounts, links, follower snapshots and the next plan."""
    new = state.append("twitter", merge.register_twitter_accounts(state.spark, raw,
                                                                  state["twitter"]))
    state.append("twitter_nfts", new.select("twitter_id", "nft_symbol"))
    rows, rej = merge.twitter_snapshots(raw, state["twitter_nfts"])
    state.extend("twitter_stats", merge.not_stored(rows, state["twitter_stats"], "twitter_id"))
    bad = _rejects(landing.responses(raw, "twitter"), "twitter").select(
        "run_id", "request_seq", F.col("request_key").alias("nft_symbol"), "reason")
    write_table(bad.unionByName(rej), root, "twitter_rejects")
    recent = state.since("twitter_stats", as_of - _dt.timedelta(hours=hours))
    write_table(refresh.plan_twitter_refresh(state["nfts"], state["twitter"], recent, as_of, hours),
                root, "twitter_refresh")
    return rows


def ingest_market(state: State, raw: DataFrame, root: str) -> DataFrame:
    """Market snapshot rows of the landing; those the series lacks are appended to it by day."""
    rows, rej = merge.market_snapshot_rows(landing.responses(raw, "market"), state["nfts"])
    write_table(rej, root, "market_rejects")
    rows = rows.select(*column_names("nft_market"))
    state.extend("nft_market", merge.not_stored(rows, state["nft_market"], "nft_symbol"))
    return rows


def ingest_activity(state: State, raw: DataFrame, root: str,
                    as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Merge activity pages into the sales log; returns the new log.

    New keys are appended partitioned by block day; repeats are recorded as
    sightings and folded into ``updated_at`` on read, never by rewriting
    the log.
    """
    log = state["nft_activity"]
    classified = _persist(state.spark, merge.classify_sales(merge.landed_sales(raw), log,
                                                            state["nfts"]), root, "sale_outcomes")
    new_rows, resighted = merge.merge_sales(classified, log, as_of)
    state.append("nft_activity", new_rows, utc_day_of_epoch(F.col("blocktime")))
    state.append(SALE_SIGHTINGS, resighted)
    write_table(classified.where(F.col("outcome").isin("rejected", "conflict")).select(
        "run_id", "request_seq", "position", "signature", "nft_symbol",
        F.col("outcome").alias("reason")), root, "activity_rejects")
    return sales_log(state)


def sales_log(state: State) -> DataFrame:
    """The sales log with the last sighting of each sale in ``updated_at``."""
    log = state["nft_activity"]
    if not state.added.get(SALE_SIGHTINGS):
        return log
    return merge.apply_sightings(log, state[SALE_SIGHTINGS])


def ingest_catalog_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of: _dt.datetime = AS_OF) -> DataFrame:
    root = _out(spark, out_dir, "ingest-catalog")
    state = State(spark, data_dir, os.path.join(root, "tables"))
    return ingest_catalog(state, state["api_responses"], root,
                          as_of)


def ingest_discord_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of: _dt.datetime = AS_OF) -> DataFrame:
    root = _out(spark, out_dir, "ingest-discord")
    state = State(spark, data_dir, os.path.join(root, "tables"))
    return ingest_discord(state, state["api_responses"], root,
                          as_of)


def ingest_twitter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       as_of: _dt.datetime = AS_OF) -> DataFrame:
    root = _out(spark, out_dir, "ingest-twitter")
    state = State(spark, data_dir, os.path.join(root, "tables"))
    return ingest_twitter(state, state["api_responses"], root,
                          as_of)


def ingest_market_job(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    root = _out(spark, out_dir, "ingest-market")
    state = State(spark, data_dir, os.path.join(root, "tables"))
    return ingest_market(state, state["api_responses"], root)


def ingest_activity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: _dt.datetime = AS_OF) -> DataFrame:
    root = _out(spark, out_dir, "ingest-activity")
    state = State(spark, data_dir, os.path.join(root, "tables"))
    return ingest_activity(state, state["api_responses"], root, as_of)


MODES = ("drops", "launchpad", "collections", "discord", "twitter", "market", "activity")


def run_modes(state: State, raw: DataFrame, root: str, modes: tuple[str, ...] = MODES,
              as_of: _dt.datetime = AS_OF) -> None:
    """Run the selected ingest modes over one landing, each on what the earlier ones stored.

    Catalog modes come first, in the order drops, launchpad, collections, then
    Discord, Twitter, market and activity.
    """
    catalog_feeds = [m for m in ("drops", "launchpad", "collections") if m in modes]
    if catalog_feeds:
        ingest_catalog(state, raw.where(F.col("feed").isin(catalog_feeds)),
                       os.path.join(root, "catalog"), as_of)
    if "discord" in modes:
        ingest_discord(state, raw, os.path.join(root, "discord"), as_of)
    if "twitter" in modes:
        ingest_twitter(state, raw, os.path.join(root, "twitter"), as_of)
    if "market" in modes:
        ingest_market(state, raw, os.path.join(root, "market"))
    if "activity" in modes:
        ingest_activity(state, raw, os.path.join(root, "activity"), as_of)


def populate_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 modes: tuple[str, ...] = MODES, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Run the selected ingest modes in fixed order over the whole landing, once.

    Returns the row count of every table afterwards.
    """
    root = _out(spark, out_dir, "populate")
    state = State(spark, data_dir, os.path.join(root, "tables"))
    run_modes(state, state["api_responses"], root, modes, as_of)
    return row_counts(state)


def add_landing(state: State, raw: DataFrame, modes: tuple[str, ...] = MODES,
                as_of: _dt.datetime = AS_OF, batches: dict[str, int] | None = None) -> bool:
    """Merge one landing into the committed tables and commit the result.

    Responses that an earlier landing had are left out, so a replay commits
    nothing, except the number of a stream's batch. All pages of one request
    must land together. Returns whether there was anything new.
    """
    used = state[USED_RESPONSES]
    feeds_of = {"collections", "launchpad", "drops", "market", "discord", "twitter", "activity"}
    fresh = stored(raw.where(F.col("feed").isin(sorted(feeds_of & set(modes))))
                   .join(used, landing.RESPONSE_KEY, "left_anti"), "landing")
    anything = not fresh.isEmpty()
    if anything:
        run_modes(state, fresh, os.path.join(state.store, "rejects", f"{state.version + 1:012d}"),
                  modes, as_of)
        state.append(USED_RESPONSES, fresh.select(*landing.RESPONSE_KEY).distinct())
    if anything or batches:
        state.commit(batches)
    return anything


def continue_populate(spark: SparkSession, data_dir: str, store: str | None = None,
                      modes: tuple[str, ...] = MODES, as_of: _dt.datetime = AS_OF,
                      files_at_once: int | None = None) -> DataFrame:
    """Merge all landed files that no earlier call has seen into the tables in ``store``.

    The landing is read as a stream of files. Each micro-batch is one run: it
    starts from the last commit, appends its rows and commits them together with
    its number, so a batch that is repeated after a stop is skipped or done
    anew, never doubled. The first run starts from the tables in ``data_dir``.
    ``modes`` restricts a stream to some feeds. Returns the row count of every
    table afterwards.
    """
    store = store or scratch_path(spark, "populated")
    stream = "landing-" + "-".join(m for m in MODES if m in modes)

    def merge_batch(batch: DataFrame, number: int) -> None:
        state = State.last_committed(spark, data_dir, store)
        if state.batches.get(stream, -1) < number:
            add_landing(state, batch, modes, as_of, {stream: number})

    landed = file_stream(spark, data_dir, "api_responses", files_at_once)
    run_available(landed.writeStream.foreachBatch(merge_batch),
                  os.path.join(store, "_checkpoints", stream))
    return row_counts(State.last_committed(spark, data_dir, store))


def compact_tables(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Joins the many small folders that runs have added to the tables in ``store``.

    Sightings move into the sales log: days with a sale that was seen again are
    written anew, and reading the log needs no join until the next run. For that,
    the first call copies the log that the tables began with into the store. No row
    changes for readers. Runs while no other run commits; returns the row count of
    every table.
    """
    state = State.last_committed(spark, data_dir, store)
    if state.added.get(SALE_SIGHTINGS):
        log, seen = "nft_activity", state[SALE_SIGHTINGS]
        state.take_in(log, utc_day_of_epoch(F.col("blocktime")))
        state.merge_folders(log, state.days_with(log, seen, ["signature", "type"]),
                            lambda rows: merge.apply_sightings(rows, seen))
        del state.added[SALE_SIGHTINGS]
    for name in sorted(state.added):
        state.merge_folders(name)
    state.commit()
    return row_counts(state)


def _fact_day(name: str) -> F.Column:
    """The UTC day a fact row belongs to: poll day, or block day for sales."""
    if name == "nft_activity":
        return utc_day_of_epoch(F.col("blocktime"))
    return utc_day(F.col("created_at"))


FACT_TABLES = ("nft_market", "discord_stats", "twitter_stats", "nft_activity")


def export_partitioned_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Write the four fact tables partitioned by UTC day; rows per table and day.

    Each table is written once with overwrite, so a rerun replaces it. The
    counts come from the written partitions, not a second pass over input.
    """
    root = _out(spark, out_dir, "facts")
    out = None
    for name in FACT_TABLES:
        df = read_table(spark, data_dir, name)
        path = table_path(root, name)
        df.withColumn("day", _fact_day(name)).write.mode("overwrite").partitionBy("day").parquet(path)
        written = spark.read.parquet(path)
        part = written.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("day").cast("date").alias("day"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
