"""The stored tables as a series of commits.

A run reads the tables of the last commit, writes what it adds into new folders
and ends with one small file that lists every folder in use. Until that file
has its name, readers see the tables as they were; a run that stops earlier
leaves only folders that nothing lists. One run at a time may commit.

Tables that only grow are never copied: each commit adds a folder, split by day
where rows have one, and readers of recent days open only those. ``merge_folders``
joins a day's many folders into one. Beside each snapshot series, its newest row per
entity is kept, so that reports of the present don't read the past.

Folders that newer commits no longer list stay where they are, for readers of older ones.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from mintwatch.functions.columns import utc_day
from mintwatch.operators.snapshots import latest_snapshot
from mintwatch.schemas import TABLES
from mintwatch.sources.files import file_system
from mintwatch.sources.tables import table_path, write_table

ALL_TABLES = ["nfts", "discord", "discord_nfts", "discord_stats", "twitter", "twitter_nfts",
              "twitter_stats", "nft_market", "nft_activity"]

# Tables that runs keep beside the stored ones: which responses they have used,
# and when a sale of the log was seen again.
USED_RESPONSES, SALE_SIGHTINGS = "used_responses", "sale_sightings"
_OWN = {
    USED_RESPONSES: StructType().add("feed", "string").add("run_id", "long")
    .add("request_seq", "long"),
    SALE_SIGHTINGS: StructType().add("signature", "string").add("type", "string")
    .add("seen_at", "timestamp"),
}
# The snapshot series, and whose snapshots they hold.
SERIES = {"nft_market": "nft_symbol", "discord_stats": "discord_id", "twitter_stats": "twitter_id"}
_COMMITS = "_commits"


class State:
    """The tables of one commit and what a run has changed in them so far."""

    def __init__(self, spark: SparkSession, data_dir: str, store: str):
        self.spark, self.store = spark, store
        self.version = 0
        self.roots = {name: data_dir for name in [*ALL_TABLES, "api_responses"]}
        self.added: dict[str, list[str]] = {}
        self.batches: dict[str, int] = {}
        self._run = uuid.uuid4().hex[:12]

    @classmethod
    def last_committed(cls, spark: SparkSession, data_dir: str, store: str) -> State:
        """The newest commit in ``store``, or the tables in ``data_dir`` without one."""
        state = cls(spark, data_dir, store)
        files, folder = file_system(spark, os.path.join(store, _COMMITS))
        if not files.exists(folder):
            return state
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        versions = sorted(n for n in names if n.endswith(".json") and n[0] != ".")
        if versions:
            text = spark.read.text(os.path.join(store, _COMMITS, versions[-1]), wholetext=True)
            for key, value in json.loads(text.first()[0]).items():
                setattr(state, key, value)
        return state

    def commit(self, batches: dict[str, int] | None = None) -> None:
        """Makes all changes visible at once, with the stream batches that they stem from."""
        self.version += 1
        self.batches |= batches or {}
        text = json.dumps({k: getattr(self, k) for k in ("version", "roots", "added", "batches")},
                          indent=1, sort_keys=True)
        name = os.path.join(self.store, _COMMITS, f"{self.version:012d}.json")
        files, target = file_system(self.spark, name)
        _, draft = file_system(self.spark, os.path.join(self.store, _COMMITS, f".{self._run}"))
        if files.exists(target):
            raise RuntimeError(f"another run has committed {name}")
        out = files.create(draft, True)
        out.write(bytearray(text, "utf-8"))
        out.close()
        if not files.rename(draft, target):
            raise RuntimeError(f"could not publish {name}")

    def _schema(self, name: str) -> StructType:
        return _OWN.get(name) or TABLES[name.removeprefix("latest_")]

    def _additions(self, name: str) -> DataFrame:
        """Rows added by commits, with ``day``, NULL where a row has none."""
        schema = StructType([*self._schema(name).fields, StructField("day", DateType())])
        return (self.spark.read.schema(schema).option("basePath", os.path.join(self.store, name))
                .parquet(*self.added[name]).select(*schema.names))

    def _first(self, name: str) -> DataFrame:
        root = self.roots.get(name)
        if root is None:
            return self.spark.createDataFrame([], self._schema(name))
        return self.spark.read.schema(self._schema(name)).parquet(table_path(root, name))

    def __getitem__(self, name: str) -> DataFrame:
        rows = self._first(name)
        return rows.unionByName(self._additions(name).drop("day")) if self.added.get(name) else rows

    def since(self, name: str, moment: _dt.datetime) -> DataFrame:
        """The table, where days before ``moment`` may be missing; rows without a day stay."""
        rows = self._first(name)
        if not self.added.get(name):
            return rows
        day = moment.astimezone(_dt.timezone.utc).date()
        recent = self._additions(name).where(F.col("day").isNull() | (F.col("day") >= F.lit(day)))
        return rows.unionByName(recent.drop("day"))

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Replaces a small table by a new version in a folder of its own."""
        root = os.path.join(self.store, "versions", f"{self._run}-{uuid.uuid4().hex[:6]}")
        write_table(df, root, name)
        self.roots[name] = root
        self.added.pop(name, None)
        return self[name]

    def append(self, name: str, rows: DataFrame, day: Column | None = None) -> DataFrame:
        """Adds rows in a new folder, by day if given, and returns them as written."""
        folder = os.path.join(self.store, name, f"added={self._run}-{uuid.uuid4().hex[:6]}")
        names = self._schema(name).names
        if day is None:
            rows.select(*names).write.parquet(folder)
        else:
            # Each day goes to few tasks, a large one to several.
            by_day = rows.select(*names, day.alias("day")).hint("rebalance", "day")
            by_day.write.partitionBy("day").parquet(folder)
        self.added[name] = [*self.added.get(name, []), folder]
        only = State(self.spark, "", self.store)
        only.added[name] = [folder]
        return only._additions(name).drop("day")

    def latest(self, name: str) -> DataFrame:
        """The newest row of each entity of a snapshot series."""
        if f"latest_{name}" in self.roots:
            return self[f"latest_{name}"]
        return latest_snapshot(self[name], SERIES[name])

    def extend(self, name: str, rows: DataFrame) -> None:
        """Adds snapshots to a series by day. Its newest rows follow from those before and
        the added ones alone, in whatever order snapshots arrive."""
        before = self.latest(name)
        added = self.append(name, rows, utc_day(F.col("created_at")))
        self.put(f"latest_{name}", latest_snapshot(before.unionByName(added), SERIES[name]))

    def take_in(self, name: str, day: Column) -> None:
        """Copies the rows that a table began with into the store, by day."""
        rows = self._first(name)
        if self.roots.get(name) is not None:
            self.roots[name] = None
            self.append(name, rows, day)

    def days_with(self, name: str, keys: DataFrame, on: list[str]) -> list[_dt.date | None]:
        """Days of the added rows that have one of the keys."""
        hit = self._additions(name).select(*on, "day").join(keys.select(*on), on, "left_semi")
        return [r.day for r in hit.select("day").distinct().collect()]

    def merge_folders(self, name: str, days: Collection[_dt.date | None] = (),
                      change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Writes each day that lies in several folders, and each of ``days``, anew into one
        folder, with ``change`` applied to its rows. Other days stay as they are."""
        places = self._folders_by_day(name)
        asked = {f"day={d or '__HIVE_DEFAULT_PARTITION__'}" for d in days}
        old = {d for d, folders in places.items() if len(folders) > 1 or d in asked}
        if not old:
            return
        self.added[name] = [folder for d in sorted(old) for folder in places[d]]
        rows = change(self._additions(name))
        self.append(name, rows, F.col("day") if any(old) else None)
        self.added[name] = [folder for d in sorted(places.keys() - old) for folder in places[d]
                            ] + self.added[name][-1:]

    def _folders_by_day(self, name: str) -> dict[str, list[str]]:
        """Folders of the added rows by the name of their day, empty where rows have none."""
        places: dict[str, list[str]] = {}
        for folder in self.added.get(name, []):
            files, where = file_system(self.spark, folder)
            inside = [f.getPath().getName() for f in files.listStatus(where)]
            days = [d for d in inside if d.startswith("day=")]
            if os.path.basename(folder).startswith("day="):
                places.setdefault(os.path.basename(folder), []).append(folder)
            elif days or any(f.endswith(".parquet") for f in inside):
                for d in days or [""]:
                    places.setdefault(d, []).append(os.path.join(folder, d) if d else folder)
        return places


def row_counts(state: State) -> DataFrame:
    """``table_name``, ``location`` and ``rows`` of every stored table."""
    out = None
    for name in ALL_TABLES:
        places = [*([table_path(state.roots[name], name)] if state.roots[name] else []),
                  *state.added.get(name, [])]
        part = state[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(places[-1]).alias("location"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
