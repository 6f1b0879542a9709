"""Streams fed two landing files in turn equal the batch job over both files."""

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mintwatch.operators import merge
from mintwatch.sources import landing
from mintwatch.sources.tables import Tables
from mintwatch.streaming import streams


@pytest.fixture()
def two_landings(data_root, tmp_path):
    """A data folder whose landing is a folder; the second file re-sends some responses."""
    src = os.path.join(data_root, "sf0.01")
    d = tmp_path / "data"
    d.mkdir()
    shutil.copy(os.path.join(src, "nfts.parquet"), d / "nfts.parquet")
    raw = pq.read_table(os.path.join(src, "api_responses.parquet"))
    folder = d / "api_responses.parquet"
    folder.mkdir()
    df = raw.to_pandas()
    first = df.iloc[: len(df) // 2]
    second = pd.concat([df.iloc[len(df) // 2:], first.iloc[::7]])
    pq.write_table(pa.Table.from_pandas(first, schema=raw.schema, preserve_index=False),
                   folder / "part-0.parquet")
    return str(d), folder, second, raw.schema


def _add_second(folder, second, schema):
    pq.write_table(pa.Table.from_pandas(second, schema=schema, preserve_index=False),
                   folder / "part-1.parquet")


def test_market_stream_across_files(spark, two_landings, tmp_path):
    d, folder, second, schema = two_landings
    out = str(tmp_path / "m")
    streams.market_snapshot_stream(spark, d, out)
    _add_second(folder, second, schema)
    got = sorted((tuple(r) for r in streams.market_snapshot_stream(spark, d, out).collect()),
                 key=str)
    t = Tables(spark, d)
    rows, _ = merge.market_snapshot_rows(landing.responses(t.api_responses, "market"), t.nfts)
    want = sorted((tuple(r)[:-1] for r in rows.collect()), key=str)
    assert got == want


def test_sale_dedup_stream_across_files(spark, two_landings, tmp_path):
    d, folder, second, schema = two_landings
    out = str(tmp_path / "a")
    streams.activity_dedup_stream(spark, d, out)
    _add_second(folder, second, schema)
    got = {r.signature: r.sightings for r in
           streams.activity_dedup_stream(spark, d, out).collect()}
    fresh = {r.signature: r.sightings for r in
             streams.activity_dedup_stream(spark, d, str(tmp_path / "b")).collect()}
    assert got == fresh


def test_sale_dedup_stream_takes_an_earlier_copy_from_a_later_file(spark, two_landings, tmp_path):
    d, folder, second, schema = two_landings
    out = str(tmp_path / "a")
    before = {r.signature: r.first_seen for r in
              streams.activity_dedup_stream(spark, d, out).collect()}
    # Made up for the test: the first file's sale responses again, fetched an hour earlier.
    copies = pq.read_table(folder / "part-0.parquet").to_pandas()
    copies = copies[copies["feed"] == "activity"].iloc[::3]
    copies = copies.assign(fetched_at=copies["fetched_at"] - pd.Timedelta(hours=1))
    _add_second(folder, copies, schema)
    got = sorted(map(tuple, streams.activity_dedup_stream(spark, d, out).collect()), key=str)
    fresh = streams.activity_dedup_stream(spark, d, str(tmp_path / "b"))
    assert got == sorted(map(tuple, fresh.collect()), key=str)
    assert any(r.first_seen < before[r.signature] for r in fresh.collect())
