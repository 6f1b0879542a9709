import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mintwatch.llm import mixing, sharding

ROWS = "doc_id long, source string, text string, shard string"


def test_shards_are_even_and_hold_every_source_in_proportion(spark):
    rows = [(i, "abc"[min(i % 5, 2)], None, "clash") for i in range(1000)] + [
        (None, None, None, None)] * 7
    dealt = sharding.interleaved_shards(spark.createDataFrame(rows, ROWS), 8, "source",
                                        ["doc_id"]).collect()
    assert len(dealt) == len(rows)
    sizes = Counter(r.shard for r in dealt)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(n))
        mix = Counter(r.source for r in dealt if r.shard == shard)
        assert abs(mix["c"] - 600 / 8) <= 2 and abs(mix["a"] - 200 / 8) <= 2


def test_few_and_no_rows_are_dealt(spark):
    three = sharding.interleaved_shards(
        spark.createDataFrame([(i, "s", "", None) for i in range(3)], ROWS), 8, "source", ["doc_id"])
    assert len({r.shard for r in three.collect()}) == 3
    assert sharding.interleaved_shards(spark.createDataFrame([], ROWS), 8, "source",
                                       ["doc_id"]).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i, "s", "x", None) for i in range(50)], ROWS)
    sharding.write_shards(sharding.interleaved_shards(rows, 4, "source", ["doc_id"]),
                          str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 50 and back.select("shard").distinct().count() == 4


def test_word_count_splits_at_ascii_white_space_only(spark):
    texts = ["", None, " ", "a", " a\tb\n", "a b c", "\x0b\x0cx\ry", "é  ü"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        mixing.word_count(F.col("t")).alias("n")).collect()
    assert [r.n for r in got] == [len(re.findall("[^\x20\x09-\x0d]+", t or "")) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(max_size=3), st.integers(0, 1000), min_size=1, max_size=6))
def test_capped_targets_share_everything_within_limits(sizes):
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}
    targets = mixing.capped_targets(sizes, weights, 3)
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6 * (1 + sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    free = [s for s in sizes if targets[s] < 3 * sizes[s] - 1e-6]
    assert len({round(targets[s] / weights[s], 6) for s in free}) <= 1


def test_mix_meets_targets_and_is_repeatable(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
        sizes = mixing.source_sizes(docs)
        ordered = sorted(sizes)
        targets = mixing.capped_targets(
            sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}, 3)

        def mix(docs=docs, targets=targets):
            return sorted((r.row.doc_id, r.source, r.size, r.copies) for r in mixing.with_copies(
                docs, targets, identity=["doc_id", "text"]).collect())

        rows = mix()
        assert len(rows) == docs.count() and rows == mix()
        assert all(0 <= copies <= 3 for *_, copies in rows)
        for s in sizes:
            taken = sum(size * copies for _, source, size, copies in rows if source == s)
            assert abs(taken - targets[s]) <= 0.01 * targets[s] + 5, (folder, s, taken, targets[s])


def test_mix_of_odd_rows(spark):
    rows = [(1, "a", None, None), (2, "a", "", None), (3, None, "x y z", None),
            (4, "b", "w " * 5000, None), *[(5, "b", "same text", None)] * 40]
    docs = spark.createDataFrame(rows, ROWS)
    out = mixing.with_copies(docs, {"=a": 0.0, "": 9.0, "=b": 5080.0})
    got = {r.row.doc_id: r.copies for r in out.collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 1, 5: 1}
    assert mixing.repeated(out).columns == docs.columns
    assert mixing.repeated(out).count() == len(rows) + 2
    assert mixing.with_copies(docs.limit(0), {}).count() == 0
