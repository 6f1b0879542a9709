"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintwatch.llm import (decontamination, language, line_dedup, mixing, near_duplicates, phrases,
                           repeated_spans, sharding, token_files, toxicity, vector_search)
from mintwatch.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents into eight shards with the corpus's mix of sources.

    Shards differ by one row at most (``law`` is ``rows``), so ``grown_shard``
    has no value.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "source")
    dealt = sharding.interleaved_shards(narrow, 8, "source", ["doc_id", "text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    found = decontamination.with_contamination(_table(spark, data_dir, "documents"),
                                               _table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        "contaminated")


# Weights of the sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def mix_targets(sizes: dict[str, int], most: int = 3) -> dict[str, float]:
    """Target words by source: all words shared by weight, within the limit."""
    ordered = sorted(sizes, key=lambda s: (s == "", s))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(ordered)}
    return mixing.capped_targets(sizes, weights, most)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sizes = mixing.source_sizes(documents)
    targets = mix_targets(sizes)
    totals = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()],
                                   "source string, source_size long, target double")
    mixed = mixing.with_copies(documents, targets, identity=["doc_id", "text"])
    return mixed.join(F.broadcast(totals), "source").select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "row.source", "copies")


def drop_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages' text without the lines that their sites repeat."""
    pages = _table(spark, data_dir, "pages")
    cleaned = line_dedup.without_boilerplate(pages, line_dedup.host_of(F.col("url")),
                                             line_dedup.html_lines(F.col("html")))
    return cleaned.select("row.page_id", "row.url", "host", "text", "n_lines", "n_dropped")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return repeated_spans.without_repeated_spans(_table(spark, data_dir, "documents"))


def _remainder(doc_id: Column, parts: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out.

    Without any label to learn from, all are undetermined.
    """
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    try:
        network = language.trained_network(documents.where(~held_out), "doc_id")
    except language.NoLabelledText:
        network = None
    named = language.with_language(
        documents, network, F.struct("doc_id", held_out.alias("held_out")))
    return named.select("id.doc_id", "id.held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    machine = toxicity.trained_machine(
        documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(
        documents, machine, F.struct("doc_id", held_out.alias("held_out")))
    return scored.select("id.doc_id", "id.held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def write_and_read_tokens(documents: DataFrame) -> DataFrame:
    """Writes the documents' token ids to files and returns what they hold."""
    path = scratch_path(documents.sparkSession, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents, path, tokenizer, end_id=2)
    return token_files.read_token_files(documents.sparkSession, path)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return write_and_read_tokens(_table(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases among those it has 100 times or more."""
    return phrases.collocations(_table(spark, data_dir, "documents"), least=100, most=2000)
