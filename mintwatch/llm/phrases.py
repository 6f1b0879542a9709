"""Phrases whose words stand together more often than by chance.

Frequent phrases are found as Toivonen does it. A sample of short stretches from
all documents proposes phrases. A pass over all texts then counts every phrase
whose two shorter parts, without its last and without its first word, are
proposed: these are the proposed phrases and their negative border. A phrase of
the border that turns out to be frequent may have frequent phrases around it that
were not counted, so the last pass, which reads the words of the frequent phrases,
counts all that contain such a one. The sample decides what is counted when,
never what is found.

Phrases are counted by 64-bit hashes. Each is counted with the key of one text
that has it, and the last pass reads a phrase's words from that text only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.session import stored

LONGEST = 5
# Proposed phrases are kept as bits by their hashes. Phrases that share a bit are counted too.
_BITS = 26
_BYTES = 3_000_000
# One of so many stretches is in the sample; they are cut after so many words at most.
_SAMPLED, _STRETCH = 8, 64
_BREAKS, _SPACE = r"[.,;:!?\n\v\f\r]+", r"[ \t]+"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _hashed(values: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct strings, each value's place among them and its hash."""
    coded = values.dictionary_encode()
    codes = coded.indices.to_numpy()
    own = np.array([xxhash.xxh3_64_intdigest(v) for v in coded.dictionary.to_pylist()] or [0],
                   np.uint64)
    return coded.dictionary, codes, own[codes]


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << _BITS) - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


class _Text:
    """The words of some texts, in stretches without punctuation or line breaks."""

    def __init__(self, texts: pa.Array, langs: pa.Array, keys: pa.Array):
        split = pc.split_pattern_regex(
            pc.replace_substring_regex(pc.ascii_lower(texts), _BREAKS, " \n "), _SPACE)
        pieces = split.flatten()
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        breaks = pc.equal(pieces, "\n").to_numpy(zero_copy_only=False)
        filled = pc.not_equal(pieces, "").to_numpy(zero_copy_only=False) & ~breaks
        self.stretch = (np.cumsum(breaks) + owner)[filled]
        self.dictionary, self.codes, self.words = _hashed(pieces.filter(pa.array(filled)))
        self.names, lang, seeds = _hashed(langs)
        self.lang = lang[owner[filled]]
        self.key = keys.to_numpy().view(np.uint64)[owner[filled]]
        # A language may have the name of a word, so its hash is mixed once more.
        self.hashes = _mixed(self.words + _mixed(seeds)[owner[filled]])

    def draw_sample(self) -> None:
        stretch = _mixed(self.stretch.astype(np.uint64) * np.uint64(1 << 32)
                         + np.arange(len(self.codes), dtype=np.uint64) // np.uint64(_STRETCH))
        drawn = stretch % np.uint64(_SAMPLED) == 0
        self.stretch, self.words, self.codes, self.hashes = (
            a[drawn] for a in (stretch, self.words, self.codes, self.hashes))

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where phrases start and the hash of each start's phrase."""
        hashes = self.hashes
        yield 1, np.arange(len(hashes)), hashes
        for n in range(2, LONGEST + 1):
            starts = np.flatnonzero(self.stretch[:max(0, len(hashes) - n + 1)]
                                    == self.stretch[n - 1:])
            longer = np.zeros_like(hashes)
            longer[starts] = _mixed(hashes[starts] * np.uint64(0xD6E8FEB86659FD93)
                                    + self.words[starts + n - 1])
            hashes = longer
            yield n, starts, hashes


def _sample_counts(text: _Text) -> Iterator[pa.RecordBatch]:
    """Numbers of all phrases of the sample."""
    text.draw_sample()
    for _, starts, hashes in text.phrases():
        found, times = np.unique(hashes[starts], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)],
                                         ["hash", "times"])


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and how often it is there."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return order[first], np.diff(np.append(first, len(ordered)))


def _hash_counts(text: _Text, proposed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Numbers of the phrases with proposed parts, each with the key of a text that has it."""
    shorter = None
    for _, starts, hashes in text.phrases():
        if shorter is not None:
            starts = starts[shorter[starts] & shorter[starts + 1]]
        shorter = _marked(proposed, hashes)
        at, times = _distinct(hashes[starts])
        at = starts[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), pa.array(times),
             pa.array(text.key[at].view(np.int64))], ["hash", "times", "key"])


def _named_counts(text: _Text, proposed: np.ndarray, frequent: np.ndarray, keyed: np.ndarray,
                  again: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words of the frequent phrases, and numbers of those that were not counted before.

    ``times`` is NULL for a phrase that was counted. Its words come from the text
    it was counted with, which has a bit in ``keyed`` and, by other bits of the
    hash, in ``again``. A row for the empty phrase holds the number of all words.
    """
    kinds, times = np.unique(text.lang, return_counts=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.zeros(len(kinds), np.int64)), text.names.take(pa.array(kinds)),
         pa.array([""] * len(kinds), pa.string()), pa.array(np.zeros(len(kinds), np.int32)),
         pa.array(times)], _NAMED)
    likely = shorter = None
    for n, starts, hashes in text.phrases():
        wanted, counted = _marked(frequent, hashes), np.ones(len(hashes), bool)
        if likely is not None:
            counted[starts] = shorter[starts] & shorter[starts + 1]
            wanted[starts] = np.where(counted[starts], wanted[starts],
                                      likely[starts] & likely[starts + 1])
        likely, shorter = wanted, _marked(proposed, hashes)
        starts = starts[wanted[starts]]
        starts = starts[~counted[starts] | _marked(keyed, hashes[starts] ^ text.key[starts])]
        starts = starts[~counted[starts] | _marked(
            again, (hashes[starts] >> np.uint64(_BITS)) ^ text.key[starts])]
        at, times = _distinct(hashes[starts])
        at = starts[at]
        parts = [text.dictionary.take(pa.array(text.codes[at + i])) for i in range(n)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), text.names.take(pa.array(text.lang[at])),
             pc.binary_join_element_wise(*parts, " "), pa.array(np.full(len(at), n, np.int32)),
             pa.array(times, mask=counted[at])], _NAMED)


_NAMED = ["hash", "lang", "phrase", "n_words", "times"]


def _count(documents: DataFrame, counter: Callable, kind: str, *bits: np.ndarray) -> DataFrame:
    """What ``counter`` finds in all documents, some megabytes of text at a time."""
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            begin = 0
            while begin < batch.num_rows:
                reach = (ends[begin - 1] if begin else 0) + _BYTES
                end = max(begin + 1, int(np.searchsorted(ends, reach, "right")))
                part = batch.slice(begin, end - begin)
                yield from counter(_Text(*part.columns), *shared.value)
                begin = end

    return documents.mapInArrow(counted, kind)


def _bits(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase by its hash: 8 MB, however many phrases there are."""
    place = F.col("hash").bitwiseAND((1 << _BITS) - 1)
    held = phrases.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(hash & 7 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (_BITS - 3), np.uint8)
    bits[held.column("byte").to_numpy()] = held.column("bits").to_numpy()
    return bits


def frequent_phrases(documents: DataFrame, least: int, text: str = "text", lang: str = "lang"
                     ) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to five words that a language has ``least`` times or more.

    Returns ``lang, phrase, n_words, times``, and ``lang, n`` with the number of
    all words. Texts are split at punctuation and line breaks and then at
    spaces and tabs; A-Z count as lower case. Overlapping occurrences count,
    and so do those in repeated rows. NULL and empty texts have no words, a
    NULL language is ``und``.
    """
    rows = documents.select(F.coalesce(text, F.lit("")).alias("text"),
                            F.coalesce(lang, F.lit("und")).alias("lang"),
                            F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(
                                (1 << _BITS) - 1).alias("key"))
    # Phrases that are just frequent are likely to have this many occurrences in the sample.
    enough = max(2, least // (3 * _SAMPLED))
    times = F.sum("times").alias("times")
    proposed = _bits(_count(rows, _sample_counts, "hash long, times long").groupBy("hash").agg(
        times).where(F.col("times") >= enough))
    found = stored(_count(rows, _hash_counts, "hash long, times long, key long", proposed).groupBy(
        "hash").agg(times, F.min("key").alias("key")).where(F.col("times") >= least),
        "phrase-hashes")
    keyed = [_bits(found.select(part.bitwiseXOR(F.col("key")).alias("hash")))
             for part in (F.col("hash"), F.shiftrightunsigned("hash", _BITS))]
    named = _count(rows, _named_counts, "hash long, lang string, phrase string, n_words int,"
                   " times long", proposed, _bits(found), *keyed).groupBy(*_NAMED[:4]).agg(times)
    counts = stored(named.join(found.select("hash", F.col("times").alias("before")), "hash", "left")
                    .select("lang", "phrase", "n_words", F.coalesce("times", "before").alias("times"))
                    .where((F.col("times") >= least) | (F.col("n_words") == 0)), "phrase-counts")
    return (counts.where("n_words > 0"),
            counts.where("n_words = 0").select("lang", F.col("times").alias("n")))


def collocations(documents: DataFrame, least: int, most: int, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``most`` phrases of each language whose parts attract each other most.

    A phrase of two words or more is cut in two where that explains it best:
    where ``1000 * a * n / (l * r)``, rounded down, is least, with the numbers of
    occurrences of the phrase (``a``), its parts (``l`` and ``r``) and all words
    (``n``). A phrase that only occurs inside a longer one is left out. Returns
    ``lang, rank, phrase, a, l, r, n, score``; ties go to the more frequent
    phrase, then by text.
    """
    frequent, totals = frequent_phrases(documents, least, text, lang)
    words = F.split("phrase", " ")

    def part(start: int | Column, length: int | Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    longer = frequent.where("n_words > 1")
    # An occurrence of a longer phrase has one of each phrase inside it, so the
    # phrases between two with equal numbers have that number too.
    inside = longer.where("n_words > 2").select("lang", "times", F.explode(F.array(
        part(1, F.col("n_words") - 1), part(2, F.col("n_words") - 1))).alias("phrase")).distinct()
    candidates = longer.join(inside, ["lang", "phrase", "times"], "left_anti")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("times").alias("a"), "k",
                       part(1, F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    known = frequent.select("lang", "phrase", "times")
    scored = (cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
              .join(known.toDF("lang", "right", "r"), ["lang", "right"])
              .join(F.broadcast(totals), "lang")
              .withColumn("score", F.expr("(cast(1000 AS decimal(4)) * cast(a AS decimal(16))"
                                          " * cast(n AS decimal(17)))"
                                          " div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
