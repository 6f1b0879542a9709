"""Finds benchmark passages in documents by winnowed fingerprints.

Everything runs in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.session import stored

WINDOW = 13
GRAM = 7
_GRAMS = WINDOW - GRAM + 1
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Fingerprints that are broadcast at once; more are joined block by block.
_BLOCK = 2_000_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once and hands it to ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def normalized_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))
    words = F.filter(F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), lambda w: w != "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _positions(last: Column) -> Column:
    """0 to ``last``, or nothing if that is below 0."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _gram_hashes(words: Column) -> Column:
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        _positions(F.size(words) - GRAM),
        lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(GRAM)])))


def _window_minima(grams: Column) -> Column:
    return F.transform(_positions(F.size(grams) - _GRAMS),
                       lambda s: F.least(*[F.get(grams, s + j) for j in range(_GRAMS)]))


def _phrase(words: Column, start: Column, length) -> Column:
    return F.concat_ws(" ", F.slice(words, start + 1, length))


def _fingerprints(text: Column) -> Column:
    """Winnowing: each gram whose hash is the least of some 13-word window.

    Each comes with its position and the words around it that any window
    holding the gram could cover; ``back`` of them stand before it.
    """
    def picked(words, grams, minima):
        # The greatest minimum of the windows over a gram equals its own hash
        # exactly if it is the least in one of them.
        least_somewhere = F.filter(_positions(F.size(grams) - 1), lambda i: F.get(
            grams, i) == F.greatest(*[F.get(minima, i - j) for j in range(_GRAMS)]))
        return F.transform(least_somewhere, lambda i: F.struct(
            F.get(grams, i).alias("gram"), i.alias("position"),
            F.least(i, F.lit(_GRAMS - 1)).alias("back"),
            _phrase(words, F.greatest(i - (_GRAMS - 1), F.lit(0)),
                    F.least(i, F.lit(_GRAMS - 1)) + WINDOW).alias("near")))

    return _let(normalized_words(text), lambda words: _let(
        _gram_hashes(words), lambda grams: _let(
            _window_minima(grams), lambda minima: picked(words, grams, minima))))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Each item's windows: ``item_id``, ``length``, ``phrase``, ``gram``, ``offset``.

    A window is 13 consecutive words; an item with fewer words is one window.
    ``gram`` is the window's least gram hash and ``offset`` where it starts;
    shorter windows have none.
    """
    def windows(words, grams, minima):
        whole = F.transform(_positions(F.size(words) - WINDOW), lambda s: F.struct(
            F.lit(WINDOW).alias("length"), _phrase(words, s, WINDOW).alias("phrase"),
            F.get(minima, s).alias("gram"),
            (F.array_position(F.slice(grams, s + 1, _GRAMS), F.get(minima, s)) - 1).cast("int")
            .alias("offset")))
        short = F.array(F.struct(
            F.size(words).alias("length"), F.concat_ws(" ", words).alias("phrase"),
            F.lit(None).cast("bigint").alias("gram"), F.lit(None).cast("int").alias("offset")))
        return F.when(F.size(words) >= WINDOW, whole).when(F.size(words) > 0, short)

    found = _let(normalized_words(F.col(text)), lambda words: _let(
        _gram_hashes(words), lambda grams: _let(
            _window_minima(grams), lambda minima: windows(words, grams, minima))))
    return (benchmark.select(F.col(item_id).alias("item_id"), F.explode(found).alias("w"))
            .select("item_id", "w.*").distinct())


def _long_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of 13-word windows, found by fingerprint and then extended."""
    prints = windows.where("gram IS NOT NULL").select("gram", "offset", "phrase").distinct()
    blocks = max(1, -(-prints.count() // _BLOCK))
    seeds = texts.select("text_key", F.explode(_fingerprints(F.col("text"))).alias("f")).select(
        "text_key", "f.*")
    at = F.col("back") - F.col("offset")
    out = None
    for block in range(blocks):
        part = prints.where(F.pmod("gram", F.lit(blocks)) == block)
        found = (seeds.join(F.broadcast(part), "gram")
                 .where((at >= 0) & (_phrase(F.split("near", " "), at, WINDOW) == F.col("phrase")))
                 .select("text_key", (F.col("position") - F.col("offset")).alias("start"),
                         F.lit(WINDOW).alias("length"), "phrase"))
        out = found if out is None else out.unionByName(found)
    return out


def _phrases_of(length: int) -> Callable[[Column], Column]:
    """All phrases of so many words, in order."""
    return lambda words: F.transform(_positions(F.size(words) - length),
                                     lambda i: _phrase(words, i, length))


def _short_hits(texts: DataFrame, windows: DataFrame) -> DataFrame | None:
    """Occurrences of items below 13 words: every phrase of their lengths."""
    short = windows.where("gram IS NULL").select("length", "phrase").distinct()
    out = None
    for length in sorted(r.length for r in short.select("length").distinct().collect()):
        phrases = _let(normalized_words(F.col("text")), _phrases_of(length))
        found = (texts.select("text_key", F.posexplode(phrases).alias("start", "phrase"))
                 .join(short.where(F.col("length") == length), "phrase")
                 .select("text_key", "start", "length", "phrase"))
        out = found if out is None else out.unionByName(found)
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each distinct text shares with the benchmark.

    Returns ``text_key`` (see ``text_key``) of texts that hold a benchmark
    window, ``n_hit``, the words covered by any such window, ``n_items`` and
    ``item_ids``, the items whose windows occur, sorted as text. Every shared
    run of 13 words is found: both sides keep the least gram hash of each
    window, so they keep a common one, and the words around it are compared.
    Texts without words match nothing. An item with a NULL id covers words but
    isn't listed. Equal texts are one row.
    """
    windows = stored(benchmark_windows(benchmark, item_id, item_text), "benchmark-windows")
    texts = documents.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    hits, short = _long_hits(texts, windows), _short_hits(texts, windows)
    hits = stored((hits if short is None else hits.unionByName(short)).distinct(),
                  "benchmark-hits")
    before = Window.partitionBy("text_key").orderBy("start", "length").rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (hits.select("text_key", "start", "length").distinct()
               .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("text_key").agg(F.sum(F.greatest(
                   F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit")))
    items = (hits.select("text_key", "phrase").distinct()
             .join(windows.select("phrase", "item_id").distinct(), "phrase")
             .groupBy("text_key")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return covered.join(items, "text_key").select(
        "text_key", "n_hit", F.size("item_ids").alias("n_items"), "item_ids")


def text_key(text: Column) -> Column:
    """Identifies a text: equal texts have equal keys, and NULL has one too."""
    return F.md5(F.coalesce(text, F.lit("")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def with_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text"
                       ) -> DataFrame:
    """Each document (``row``) with ``n_words``, ``n_hit``, ``n_items``,
    ``item_ids`` and ``contaminated``. NULL and empty texts have no words."""
    shared = contamination(documents, benchmark, text)
    counted = documents.select(
        F.struct("*").alias("row"), text_key(F.col(text)).alias("text_key"),
        F.size(normalized_words(F.col(text))).cast("long").alias("n_words"))
    zero, none = F.lit(0).cast("long"), F.array().cast("array<string>")
    return counted.join(shared, "text_key", "left").select(
        "row", "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce(F.col("n_items").cast("long"), zero).alias("n_items"),
        F.coalesce("item_ids", none).alias("item_ids"),
        is_contaminated(F.coalesce("n_hit", zero), F.col("n_words")).alias("contaminated"))
