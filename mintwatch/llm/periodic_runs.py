"""Stretches of a text that repeat themselves word for word.

A run is a stretch of words with a period: words that lie the period apart are
equal, all along it. Runs are found in two steps. On the harmonic grid of each
period (its multiples), a run of four periods has four equal words in a row of
grid points; that leaves few places to look at. From each, the run reaches as
far as the text agrees with itself one period further on, which is a question
for the longest common extension of two suffixes.

Those are answered from a difference cover: a set of remainders such that any
two places reach sampled ones after the same few steps. Only suffixes at
sampled places are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every difference modulo 13 is one of two of these remainders.
_MODULUS, _COVER = 13, np.array([0, 1, 3, 9])
# Words that are searched together, and grid points looked at together.
_WORDS, _POINTS = 200_000, 2_000_000
SPACE = r"[ \t\n\v\f\r]+"

RUNS = "array<struct<start: long, length: long, period: long>>"


def _ranked(keys: list[np.ndarray]) -> np.ndarray:
    """Dense ranks from 1 of rows by several columns of numbers from 0 up."""
    packed, span = keys[0].astype(np.int64), int(keys[0].max(initial=0)) + 1
    for key in keys[1:]:
        width = int(key.max(initial=0)) + 1
        if span * width >= 1 << 62:
            kinds, packed = np.unique(packed, return_inverse=True)
            span = len(kinds)
        packed, span = packed * width + key, span * width
    return np.unique(packed, return_inverse=True)[1] + 1


class CommonExtensions:
    """How far the suffixes at two places of a sequence of numbers agree."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # The end of the sequence agrees with nothing, not even with itself.
        self.words = np.concatenate([words + 1, np.zeros(_MODULUS, np.int64)])
        places = np.arange(self.size + 1)
        places = places[np.isin(places % _MODULUS, _COVER)]
        index = np.full(self.size + 1, -1)
        index[places] = np.arange(len(places))
        ranks = [_ranked([self.words[places + i] for i in range(_MODULUS)])]
        step = _MODULUS
        while ranks[-1].max(initial=0) < len(places) and step <= self.size:
            ranks.append(_ranked([ranks[-1], self._at(ranks[-1], index, places + step)]))
            step *= 2
        order = np.argsort(ranks[-1])
        self.index, self.rank = index, np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))
        self.lowest = self._minima(self._neighbours(places[order], index, ranks))
        offsets = np.zeros(_MODULUS, np.int64)
        for a in _COVER:
            offsets[(_COVER - a) % _MODULUS] = a
        self.offsets = offsets

    def _at(self, ranks: np.ndarray, index: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks of sampled places; 0 beyond the end."""
        inside = places <= self.size
        return np.where(inside, ranks[index[np.minimum(places, self.size)]], 0)

    def _neighbours(self, sorted_places, index, ranks) -> np.ndarray:
        """Length of the common start of each sampled suffix and the next one in order."""
        a, b = sorted_places[:-1].copy(), sorted_places[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            step = _MODULUS << level
            left, right = self._at(ranks[level], index, a), self._at(ranks[level], index, b)
            same = np.where((left == right) & (left > 0), step, 0)
            common, a, b = common + same, a + same, b + same
        return common + self._word_by_word(a, b, np.full(len(a), _MODULUS))

    def _word_by_word(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal words at the start of two suffixes, up to ``most``."""
        agreed, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        for step in range(int(most.max(initial=0))):
            left = self.words[np.minimum(a[going] + step, self.size)]
            right = self.words[np.minimum(b[going] + step, self.size)]
            going = going[(left == right) & (left > 0) & (most[going] > step)]
            agreed[going] += 1
        return agreed

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Least values of all stretches whose length is a power of two."""
        table = [values]
        while 2 << (len(table) - 1) <= len(values):
            half, last = 1 << (len(table) - 1), table[-1]
            table.append(np.minimum(last[:-half], last[half:]))
        return table

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of words that agree."""
        shift = (self.offsets[(b - a) % _MODULUS] - a) % _MODULUS
        near = self._word_by_word(a, b, shift)
        far = np.flatnonzero(near == shift)
        left = self.rank[self.index[a[far] + shift[far]]]
        right = self.rank[self.index[b[far] + shift[far]]]
        low, high = np.minimum(left, right), np.maximum(left, right)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            chosen = np.flatnonzero(level == k)
            table = self.lowest[k]
            near[far[chosen]] += np.minimum(table[low[chosen]], table[high[chosen] - (1 << k)])
        return near


def _grid(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where four grid points in a row hold one word."""
    most = lengths // 4
    text = np.repeat(np.arange(len(lengths)), most)
    period = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    points = (lengths[text] - 1) // period - 2
    found = []
    edges = np.searchsorted(np.cumsum(points), np.arange(0, points.sum(), _POINTS), "left")
    for begin, end in zip(edges, [*edges[1:], len(points)], strict=True):
        n, own = points[begin:end], period[begin:end]
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        own = np.repeat(own, n)
        places = np.repeat(starts[text[begin:end]], n) + steps * own
        for k in range(3):
            same = words[places + k * own] == words[places + (k + 1) * own]
            places, own = places[same], own[same]
        found.append((places, own))
    return (np.concatenate([f[0] for f in found] or [np.zeros(0, np.int64)]),
            np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)]))


def periodic_runs(words: np.ndarray, lengths: np.ndarray, least: int = 6
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts that lie one after the other in ``words``.

    Words are numbers from 0 up. A run has a smallest period q, at least
    ``least`` and 4q words, and can't be extended. Returns the text, the start
    in it, the length and the period of each run, in that order.
    """
    words, lengths = words.astype(np.int64), lengths.astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    places, periods = _grid(words, starts, lengths)
    if not len(places):
        return (np.zeros(0, np.int64),) * 4
    owner = np.searchsorted(starts, places, "right") - 1
    kept, owner = np.unique(owner, return_inverse=True)
    # Only texts with such places are indexed, each closed by a word of its own.
    sizes = lengths[kept] + 1
    begins = np.cumsum(sizes) - sizes
    joined = np.repeat(words.max() + 1 + np.arange(len(kept)), sizes)
    inside = np.ones(len(joined), bool)
    inside[begins + sizes - 1] = False
    joined[inside] = words[np.isin(np.repeat(np.arange(len(lengths)), lengths), kept)]
    a = begins[owner] + places - starts[kept[owner]]
    b = a + periods
    end = b + CommonExtensions(joined).of(a, b)
    start = a - CommonExtensions(joined[::-1].copy()).of(len(joined) - a, len(joined) - b)
    long = end - start >= np.maximum(least, 4 * periods)
    owner, start, end, periods = owner[long], start[long], end[long], periods[long]
    # A run is also found under the multiples of its period; the smallest comes first.
    order = np.lexsort((periods, end, start))
    start, end, periods, owner = start[order], end[order], periods[order], owner[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, periods, owner = start[first], end[first], periods[first], owner[first]
    order = np.lexsort((periods, start))
    owner = owner[order]
    return kept[owner], start[order] - begins[owner], (end - start)[order], periods[order]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts and each text's number of words."""
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), SPACE)
    pieces, ends = split.flatten(), np.cumsum(pc.list_value_length(split).to_numpy())
    filled = pc.not_equal(pieces, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return pieces.filter(filled), np.diff(before[ends], prepend=0)


def _listed(owner: np.ndarray, texts: int, values: pa.Array) -> pa.Array:
    ends = np.searchsorted(owner, np.arange(texts + 1), "left")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _collapse(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, lengths = _words(texts)
    codes = words.dictionary_encode().indices.to_numpy()
    text, start, length, period = periodic_runs(codes, lengths)
    begins = np.cumsum(lengths) - lengths
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins[text] + start + period, 1)
    np.add.at(change, begins[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    owner = np.repeat(np.arange(len(lengths)), lengths)[kept]
    rest = pc.binary_join(_listed(owner, len(lengths), words.filter(pa.array(kept))), " ")
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)],
                                      ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(lengths, pa.int64()), _listed(text, len(lengths), runs), rest],
        ["id", "n_words", "runs", "text"])


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, by exact fractions; the first one of equals, NULL for none."""
    return F.reduce(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
        run).otherwise(best))


def runs_as_text(runs: Column) -> Column:
    """A line ``start,length,period`` for each run."""
    return F.concat_ws("", F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))


def with_periodic_runs(documents: DataFrame, identity: Column, text: str = "text") -> DataFrame:
    """``identity`` with the runs of every whole text and the text without them.

    Words stand between ASCII white space. ``runs`` lists every run of at least
    six words and four periods by start, then period; ``n_words`` counts the
    words. ``text`` keeps the first period of each run and all words outside
    runs, joined by single spaces. NULL, empty and wordless texts have no run
    and give an empty text. Rows stay apart, also equal ones.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts are taken together while they have about so many words, of six bytes each.
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            begin = 0
            while begin < batch.num_rows:
                reach = (sizes[begin - 1] if begin else 0) + 6 * _WORDS
                end = max(begin + 1, int(np.searchsorted(sizes, reach, "right")))
                part = batch.slice(begin, end - begin)
                yield _collapse(part.column("id"), part.column("text"))
                begin = end

    rows = documents.select(identity.alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"id {kind}, n_words long, runs {RUNS}, text string")
