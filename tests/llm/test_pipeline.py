from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, toxic int"


def _kept(spark, folder, docs, labels):
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(docs, DOCS), str(folder))
    return sorted(r.doc_id for r in kept.collect())


def test_without_labels_no_document_is_toxic(spark, tmp_path):
    docs = [(1, "some words here", "a"), (2, None, "a"), (3, "", None)]
    for name, labels in (("none", []), ("null", [(1, None)]), ("others", [(9, 1)])):
        assert _kept(spark, tmp_path / name, docs, labels) == [1, 2, 3]


def test_wordless_documents_stay_where_most_labels_are_toxic(spark, tmp_path):
    docs = [(i, "awful words", "a") for i in range(9)] + [(10, None, "a"), (11, "12 !", "a")]
    assert _kept(spark, tmp_path, docs, [(i, 1) for i in range(9)]) == [10, 11]


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e, f = (" ".join(f"{x}{i}" for i in range(20)) for x in "abcdef")
    docs = [(None, a, "x"), (1, a + " more", "x"), (None, b, "x"),  # NULL ids
            (2, c, "x"), (3, c, "x"), (3, d, "x"),  # an id in use for two texts
            (4, e, "x"), (4, e, "x"), (4, e, "y"), (5, e, "x"),  # repeated rows
            (None, f, "x"), (None, f, "x"), (6, None, "x"), (7, "", "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, DOCS), "")
    assert kept.columns == ["doc_id", "text", "source"]
    named = spark.createDataFrame(docs, DOCS).withColumn("copy", F.lit(0))
    assert corpus_pipeline.drop_near_duplicates(spark, named, "").count() == kept.count()
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a + " more"), (None, b), (2, c), (3, d), (4, e), (None, f), (6, None), (7, "")], key=str)
