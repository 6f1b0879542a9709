"""Removes passages that an earlier document already has.

Texts are split into sentences, and long sentences into segments. Every run of
consecutive segments that has just over ``LEAST_WORDS`` words is hashed, runs with
equal hashes meet across the corpus, and segments covered by any but the first of
them go. Where a long sentence is split depends on nothing but the two words at
that place, so a passage copied into the middle of a sentence has the same segments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.session import stored

LEAST_WORDS = 25
# Sentences with more words are split, at about every third word.
LONG = 12
# A sentence ends at a full stop and at a line break. It also ends before a
# capital in running text, where a passage may have been pasted in.
_ENDS = re.compile(r"\s(?:(?<=[.!?]\s)\s*|(?<=\n)\n*"
                   r"|(?<=[a-zß-öø-ÿ,;:] )(?=[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]))")
_WORD = re.compile(r"\S+\s*")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def sentences(text: str) -> list[str]:
    """The text in sentences, each with the white space that follows it."""
    cuts = [m.end() for m in _ENDS.finditer(text)]
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True) if b > a]


def _borders(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first word of each segment, and the end of the text."""
    ends = np.append(starts[1:], len(words))
    long = np.repeat(ends - starts > LONG, ends - starts)
    before, after = words[:-1], words[1:]
    pair = (before * np.uint64(_BASE)) ^ after
    split = ((pair * np.uint64(_BASE) >> np.uint64(32)) % np.uint64(3) == 0) | (before == after)
    inside = np.flatnonzero(split & long[1:]) + 1
    return np.unique(np.concatenate([starts, inside, [len(words)]]))


def runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of each run: the fewest segments that have ``LEAST_WORDS``
    words, from every border onwards and from the end of every sentence backwards."""
    split = [s.lower().split() for s in sentences(text)]
    total = np.cumsum([0, *map(len, split)])
    n = int(total[-1])
    if n < LEAST_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    joined = "\n".join(w for s in split for w in s).encode("utf-8", "surrogatepass")
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, joined.split(b"\n")), np.uint64, n)
    starts = np.unique(total[total < n])
    borders = _borders(words, starts)
    onwards = borders[borders <= n - LEAST_WORDS]
    ends = borders[np.searchsorted(borders, onwards + LEAST_WORDS)]
    back = np.append(starts, n)
    back = back[back >= LEAST_WORDS]
    at = np.searchsorted(borders, back - LEAST_WORDS, "right") - 1
    other = ends[at] != back
    first, end = np.append(onwards, onwards[at[other]]), np.append(ends, back[other])
    # A polynomial hash: the difference of two prefix sums, moved to place 0.
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(_BASE, n))])
    hashes = (prefix[end] - prefix[first]) * _powers(_INVERSE, n)[first]
    return hashes.view(np.int64), first, end


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs(t.as_py() or "") for t in batch.column("text")]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        hashes, first, end = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)])
                              for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), batch.column("doc_id").take(rows), batch.column("row_key").take(rows),
             pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))],
            ["run", "doc_id", "row_key", "first", "end"])


def without_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    """The text without the words of the spans and the white space after them,
    its number of sentences, and how many of them have lost words."""
    parts = sentences(text)
    total = np.cumsum([0, *(len(p.split()) for p in parts)])
    gone = np.zeros(total[-1], bool)
    for first, end in spans:
        gone[first:end] = True
    lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[total])
    if gone.all():
        return "", len(parts), int((lost > 0).sum())
    for i in np.flatnonzero(lost):
        words = _WORD.findall(parts[i]) if lost[i] < total[i + 1] - total[i] else []
        parts[i] = "".join(w for w, cut in zip(words, gone[total[i]:total[i + 1]]) if not cut)
    return "".join(parts), len(parts), int((lost > 0).sum())


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, touched = [], [], []
        for value, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            text, cut = value.as_py(), spans.as_py()
            kept, total, lost = (
                without_words(text, [(s["first"], s["end"]) for s in cut]) if cut
                else (text, len(sentences(text or "")), 0))
            texts.append(kept)
            totals.append(total)
            touched.append(lost)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int32()),
             pa.array(touched, pa.int32())], ["doc_id", "text", "n_sentences", "n_removed"])


def without_repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text"
                           ) -> DataFrame:
    """Removes segments covered by a run that occurs earlier in the corpus.

    The first occurrence by id and place stays whole; others go, within a
    document too. A repeated passage goes up to the sentence where it starts or
    ends with one; else a few of its words may stay at either end, those of
    segments that it shares with the text around it.

    Returns ``doc_id``, the cleaned ``text``, ``n_sentences`` and
    ``n_removed``, the sentences that lost all or some of their words. Words
    compare without regard to case. A copy of an earlier document keeps its row
    with an empty text. NULL stays NULL, texts below 25 words stay as they are,
    and rows equal in id and text count as one document. A NULL id comes first.

    Only hashes are shuffled to find the runs that repeat; their places are
    gathered for those alone.
    """
    keyed = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                             F.xxhash64(doc_id, text).alias("row_key"))
    found = stored(keyed.select("doc_id", "text", "row_key").mapInArrow(
        _runs, "run long, doc_id long, row_key long, first int, end int"), "span-all")
    place = F.struct("doc_id", "row_key", "first")
    several = stored(found.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("run"), "span-runs")
    places = stored(found.join(several, "run"), "span-places")
    # Stored before it meets the same key again, so that Spark can split a passage's many places.
    earliest = stored(places.groupBy("run").agg(F.min(place).alias("earliest")), "span-first")
    later = places.join(earliest, "run").where(~place.eqNullSafe(F.col("earliest")))
    # Where a text repeats itself at once, the first occurrence is left out of the cut.
    free = F.when(F.col("row_key") == F.col("earliest.row_key"), F.greatest(
        "first", F.col("earliest.first") + F.col("end") - F.col("first"))).otherwise(F.col("first"))
    cut = later.select("row_key", free.alias("first"), "end").where("first < end")
    spans = stored(cut.distinct().groupBy("row_key").agg(
        F.collect_list(F.struct("first", "end")).alias("spans")), "span-cuts")
    return (keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_without, "doc_id long, text string, n_sentences int, n_removed int"))
