import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintwatch.llm import language, queries, toxicity, vector_search


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    out = F.col("doc_id") % 4 == 1
    network = language.trained_network(docs.where(~out), "doc_id")
    got = language.with_language(docs.where(out), network, F.struct("doc_id", "lang")).collect()
    assert len(got) == docs.where(out).count()
    assert np.mean([r.lang_pred == r.id.lang for r in got]) > 0.95


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, lang, text * 5) for i in range(20)
            for lang, text in (("x", "aba bab "), ("y", "zuz uzu "))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    network = language.trained_network(docs, "doc_id")
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 !?"), (4, "aba bab"), (5, "uzu zuz " * 9000), (None, "bab")],
        "doc_id long, text string")
    got = {r.id: r for r in language.with_language(odd, network, F.col("doc_id")).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {
        1: "und", 2: "und", 3: "und", 4: "x", 5: "y", None: "x"}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.with_language(odd.limit(0), network, F.col("doc_id")).count() == 0
    with pytest.raises(ValueError):
        language.trained_network(docs.limit(0), "doc_id")


def test_documents_without_any_label_are_undetermined(spark, tmp_path):
    for name, rows in (("empty", []), ("unlabelled", [(1, "some text", None), (2, None, None)])):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
            str(tmp_path / name / "documents.parquet"))
        got = queries.identify_languages(spark, str(tmp_path / name)).collect()
        assert sorted((r.doc_id, r.lang_pred, r.score) for r in got) == [
            (i, "und", 0.0) for i, _, _ in rows]


def test_toxicity_of_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet"))
                    for t in ("documents", "labels"))
    out = F.col("doc_id") % 5 == 1
    machine = toxicity.trained_machine(docs, labels.where(~out))
    scored = toxicity.with_toxicity(docs, machine, F.col("doc_id")).withColumnRenamed("id", "doc_id")
    got = scored.join(labels.where(out), "doc_id").select("score", "toxic").collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in got]
    caught = [r.score >= 0.5 for r in got if r.toxic]
    clean = [r.score >= 0.5 for r in got if not r.toxic]
    assert np.mean(right) > 0.95 and np.mean(caught) > 0.75 and np.mean(clean) < 0.01


def test_pairs_of_words_are_learnt():
    # Made-up words: only the two together are toxic.
    rng = np.random.default_rng(0)
    sets, targets = [], []
    for _ in range(3000):
        a, b = rng.random(2) < 0.5
        words = [f"w{i}" for i in rng.integers(0, 200, 5)] + ["fool"] * int(a) + [
            "group"] * int(b)
        sets.append(toxicity.terms(" ".join(words)))
        targets.append(float(a and b))
    machine = toxicity.FactorizationMachine()
    machine.fit(sets, np.array(targets, np.float32))
    fool, group, both = (np.mean(machine.scores([toxicity.terms(
        f"{words} w{i} w{i + 1} w{i + 2} w{i + 3} w{i + 4}") for i in range(0, 195, 5)]))
        for words in ("fool", "group", "fool group"))
    assert both > 0.9 and max(fool, group) < 0.1


def test_odd_texts_have_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b " * 9000), (None, "x")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (3, None), (None, 1), (9, 0)], "doc_id long, toxic int")
    for marked in (labels, labels.limit(0)):
        machine = toxicity.trained_machine(docs, marked)
        got = toxicity.with_toxicity(docs, machine, F.col("doc_id")).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)


def _nearest(vectors, query, k=5):
    v = np.array(query[1], np.float64)
    scored = []
    for i, w in vectors:
        if i != query[0]:
            w = np.array(w, np.float64)
            scored.append((-(v * w).sum() / (np.sqrt((v ** 2).sum()) * np.sqrt((w ** 2).sum())), i))
    return [i for _, i in sorted(scored)[:k]]


def test_recall_against_brute_force(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    got = {}
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    wanted = {q[0]: set(_nearest(rows, q)) for q in rows if q[0] % 50 == 0}
    assert set(got) == set(wanted)
    assert np.mean([len(got[q] & w) / len(w) for q, w in wanted.items()]) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, []),
            (6, [0.0, 0.0]), (7, [None, 1.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]),
            (None, [1.0, 1.0]), (3, [0.0, 1.0]), (10, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id IN (0, 3, 4, 6)")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in got) == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0), (0, 4, 10, -1.0),
        (3, 1, 0, 0.0), (3, 2, 1, 0.0), (3, 3, 2, 0.0), (3, 4, 10, 0.0)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_multiples_of_a_vector_tie_by_id(spark):
    rows = [(i * 37 % 101, [float(i), 2.0 * i, 3.0 * i]) for i in range(1, 101)]
    rows += [(i, [1.0, float(i), 0.0]) for i in range(200, 300)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id IN (3, 90)")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [
        (q, n, i) for q, near in ((3, (1, 2, 4, 5, 6)), (90, (1, 2, 3, 4, 5)))
        for n, i in enumerate(near, 1)]


def test_many_equal_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(i, [float(i), 1.0]) for i in range(300, 400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 2")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 3, 4, 5]
