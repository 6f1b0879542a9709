"""Toxicity by a factorization machine over hashed words.

Besides a weight for each word, the machine learns a short vector for each
word, and the products of these vectors weigh pairs of words: an insult
together with the mention of a group counts more than either alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 18
FACTORS = 4
# Texts that are scored together.
_AT_ONCE = 256
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Sorted bins of the text's distinct words and stems, in lower case.

    Stems are the first four and five letters of longer words, so that a word
    is known in forms that training has not seen.
    """
    words = set(_WORD.findall((text or "").lower()))
    words |= {w[:n] + "-" for w in words if len(w) > 4 for n in (4, 5)}
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(w) % BINS for w in words),
                                 np.int32, len(words)))


class FactorizationMachine:
    """Scores sets of terms; fitted by proximal AdaGrad in numpy."""

    def __init__(self, seed: int = 3):
        self.bias = 0.0
        self.weights = np.zeros(BINS, np.float32)
        self.vectors = np.random.default_rng(seed).normal(
            0, 0.01, (BINS, FACTORS)).astype(np.float32)

    def margins(self, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each set and the sum of its vectors.

        ``flat`` holds all sets, one after the other, none of them empty.
        """
        own = self.vectors[flat]
        total = np.add.reduceat(own, starts, axis=0)
        pairs = (total ** 2 - np.add.reduceat(own ** 2, starts, axis=0)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[flat], starts) + pairs, total

    def fit(self, sets: list[np.ndarray], targets: np.ndarray, steps: int = 1500, rate: float = 0.3,
            sparsity: float = 1e-3, least_texts: int = 3, seed: int = 3) -> None:
        """Learns in about so many steps of 128 sets; words of fewer than ``least_texts`` texts
        keep no weight. ``sparsity`` draws weights that don't help to zero. Without any sets the
        machine knows nothing toxic and scores every text close to 0."""
        counts = np.bincount(np.concatenate(sets), minlength=BINS) if sets else np.zeros(BINS)
        common = counts >= least_texts
        self.vectors[~common] = 0
        sets = [s[common[s]] for s in sets]
        usable = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
        rate_of = np.clip(targets.mean() if len(targets) else 0, 1e-3, 1 - 1e-3)
        self.bias = float(np.log(rate_of / (1 - rate_of)))
        rng = np.random.default_rng(seed)
        seen_w, seen_v = np.full(BINS, 1e-2, np.float32), np.full((BINS, FACTORS), 1e-2, np.float32)
        epochs = -(-steps * 128 // max(len(usable), 128)) if len(usable) else 0
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(usable), max(1, len(usable) // 128)):
                lengths = np.array([len(sets[i]) for i in part])
                flat = np.concatenate([sets[i] for i in part])
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                margin, total = self.margins(flat, starts)
                error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - targets[part])
                         / len(part)).astype(np.float32)
                each = np.repeat(error, lengths)
                touched = np.flatnonzero(np.bincount(flat, minlength=BINS))
                gradient = np.bincount(flat, each, BINS)[touched]
                step = self._step(seen_w, touched, gradient, rate)
                moved = self.weights[touched] - step * gradient
                self.weights[touched] = np.sign(moved) * np.maximum(
                    np.abs(moved) - step * sparsity, 0)
                pull = each[:, None] * (np.repeat(total, lengths, axis=0) - self.vectors[flat])
                for f in range(FACTORS):
                    gradient = np.bincount(flat, pull[:, f], BINS)[touched]
                    step = self._step(seen_v[:, f], touched, gradient, rate / 4)
                    moved = self.vectors[touched, f] - step * gradient
                    self.vectors[touched, f] = np.sign(moved) * np.maximum(
                        np.abs(moved) - step * sparsity, 0)
                self.bias -= rate / 10 * float(error.sum())

    @staticmethod
    def _step(seen: np.ndarray, touched: np.ndarray, gradient: np.ndarray, rate: float):
        seen[touched] += gradient ** 2
        return rate / np.sqrt(seen[touched])

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        """Probability that each set is toxic; 0 for the empty set, which has no toxic word."""
        scores = np.zeros(len(sets))
        full = [i for i, s in enumerate(sets) if len(s)]
        if full:
            lengths = [len(sets[i]) for i in full]
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
            margins = self.margins(np.concatenate([sets[i] for i in full]), starts)[0]
            scores[full] = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        return scores


def trained_machine(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                    text: str = "text", label: str = "toxic", most: int = 16_000
                    ) -> FactorizationMachine:
    """Fits the machine on up to ``most`` labelled documents.

    Those with the smallest hashes of their ids are taken, so the sample has
    the labels' own rates and at most 16,000 sets of terms reach the driver.
    Rows with a NULL id, label or text are left out; of repeated labels for one
    id the highest counts. If no row is left, every text scores below 0.5.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(most))
    rows = documents.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")

    def termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [terms(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"),
                 pa.array(sets, pa.binary())], ["id", "label", "terms"])

    sample = sorted(rows.select("id", "label", "text").mapInArrow(
        termed, "id string, label int, terms binary").collect())
    machine = FactorizationMachine()
    machine.fit([np.frombuffer(r.terms, np.int32) for r in sample],
                np.array([r.label for r in sample], np.float32))
    return machine


def _scored(machine: FactorizationMachine, batches: Iterator[pa.RecordBatch], text: str
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their scores; the terms of few texts are held at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            part = batch.slice(start, _AT_ONCE)
            yield part, machine.scores([terms(t.as_py()) for t in part.column(text)])


def with_toxicity(documents: DataFrame, machine: FactorizationMachine, identity: Column,
                  text: str = "text") -> DataFrame:
    """``identity`` with ``score``, from 0 to 1, of every row's whole text.

    NULL, empty and wordless texts score 0, whatever the labels' base rate.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(machine, batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())],
                                             ["id", "score"])

    rows = documents.select(identity.alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double")


def without_toxic(documents: DataFrame, machine: FactorizationMachine, text: str = "text",
                  limit: float = 0.5) -> DataFrame:
    """The rows whose whole text scores less than ``limit``, with all their columns."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(machine, batches, text):
            yield part.filter(pa.array(scores < limit))

    return documents.mapInArrow(clean, documents.schema)
