"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of 256 bytes, each filter keeps
its strongest response, and a softmax layer turns these into probabilities.
The first layer reads single bytes, so a filter is a table with one row of
weights per byte value and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 16
LENGTH = 256
UNDETERMINED = "und"
_AT_ONCE = 512


class NoLabelledText(ValueError):
    """There is nothing to learn languages from."""


def windows(data: bytes) -> np.ndarray:
    """The bytes in rows of 256, the last one padded with zeros."""
    n = max(1, -(-len(data) // LENGTH))
    return np.frombuffer(data.ljust(n * LENGTH, b"\0"), np.uint8).reshape(n, LENGTH)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


class ByteNetwork:
    """Weights of the network, with training and prediction in numpy."""

    def __init__(self, labels: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.tables = [[rng.normal(0, 0.1, (256, FILTERS)).astype(np.float32) for _ in range(w)]
                       for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def pooled(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list]:
        """Each filter's strongest response, at least 0, and where it was."""
        best, at = [], []
        for tables in self.tables:
            span = LENGTH - len(tables) + 1
            response = tables[0][rows[:, :span]]
            for j, table in enumerate(tables[1:], 1):
                response += table[rows[:, j:j + span]]
            if places:
                at.append(response.argmax(axis=1))
            best.append(np.maximum(response.max(axis=1), 0))
        return np.concatenate(best, axis=1), at

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def train(self, rows: np.ndarray, targets: np.ndarray, epochs: int = 6, rate: float = 0.1,
              seed: int = 5) -> None:
        """AdaGrad on the cross-entropy; each filter learns where it peaked."""
        rng = np.random.default_rng(seed)
        seen = [[np.full_like(t, 1e-3) for t in ts] for ts in self.tables]
        seen_dense, seen_bias = np.full_like(self.dense, 1e-3), np.full_like(self.bias, 1e-3)

        def step(weights, squares, gradient):
            squares += gradient ** 2
            weights -= rate * gradient / np.sqrt(squares)

        columns = np.arange(FILTERS)
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                pooled, places = self.pooled(rows[part], places=True)
                error = self.probabilities(pooled)
                error[np.arange(len(part)), targets[part]] -= 1
                error /= len(part)
                back = (error @ self.dense.T) * (pooled > 0)
                step(self.dense, seen_dense, pooled.T @ error)
                step(self.bias, seen_bias, error.sum(axis=0))
                for k, tables in enumerate(self.tables):
                    own = back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j, table in enumerate(tables):
                        gradient = np.zeros_like(table)
                        read = np.take_along_axis(rows[part], places[k] + j, axis=1)
                        np.add.at(gradient, (read, np.broadcast_to(columns, read.shape)), own)
                        step(table, seen[k][j], gradient)

    def classify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each whole text's language and the mean probability of its windows."""
        rows = [windows(_bytes(t)) for t in texts]
        ends = np.cumsum([len(r) for r in rows])
        every = np.concatenate(rows)
        odds = np.concatenate([self.probabilities(self.pooled(every[i:i + _AT_ONCE])[0])
                               for i in range(0, len(every), _AT_ONCE)])
        mean = np.add.reduceat(odds, np.concatenate([[0], ends[:-1]]), axis=0) / np.diff(
            ends, prepend=0)[:, None]
        top = mean.argmax(axis=1)
        return ([self.labels[i] for i in top],
                np.clip(mean[np.arange(len(top)), top], 0, 1).astype(float).tolist())


def trained_network(labelled: DataFrame, identity: str, text: str = "text", label: str = "lang",
                    per_label: int = 1600) -> ByteNetwork:
    """Fits the network on ``per_label`` windows of each language.

    They are drawn from all windows of all its texts by the hash of ``identity``
    and place, so at most 400 KB a language reach the driver. Rows equal in
    identity and text count once; those without label, text or identity are left
    out. Raises NoLabelledText if no row is left.
    """
    data = F.col(text).cast("binary")
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()
                            & F.col(identity).isNotNull()).select(
        F.col(label).alias("label"), F.xxhash64(identity, text).alias("key"), data.alias("data"))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("data") / LENGTH).cast("int") - 1)
    places = usable.select("label", "key", last.alias("last")).distinct().select(
        "label", "key", F.explode(F.sequence(F.lit(0), "last")).alias("place"))
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("key", "place"), "key", "place")
    chosen = places.withColumn("drawn", F.row_number().over(by_hash)).where(
        F.col("drawn") <= per_label).drop("drawn")
    sample = sorted(
        usable.join(F.broadcast(chosen), ["label", "key"])
        .select("label", "key", "place",
                F.expr(f"substring(data, place * {LENGTH} + 1, {LENGTH})").alias("data"))
        .distinct().collect())
    if not sample:
        raise NoLabelledText("no labelled text to learn languages from")
    labels = sorted({r.label for r in sample})
    network = ByteNetwork(labels)
    network.train(np.concatenate([windows(bytes(r.data).lower()) for r in sample]),
                  np.array([labels.index(r.label) for r in sample]))
    return network


def with_language(documents: DataFrame, network: ByteNetwork | None, identity: Column,
                  text: str = "text") -> DataFrame:
    """``identity`` with ``lang_pred`` and ``score`` for every row.

    All windows of the whole text count. A text that is NULL or has no letter
    is ``und`` with a score of 0, and so is every text without a network.
    """
    if network is None:
        return documents.select(identity.alias("id"), F.lit(UNDETERMINED).alias("lang_pred"),
                                F.lit(0.0).alias("score"))

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if ok else "" for t, ok in zip(
                batch.column("text").to_pylist(), batch.column("lettered").to_pylist(), strict=True)]
            names, scores = network.classify(texts) if texts else ([], [])
            known = batch.column("lettered").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"),
                 pa.array([n if k else UNDETERMINED for n, k in zip(names, known, strict=True)],
                          pa.string()),
                 pa.array([s if k else 0.0 for s, k in zip(scores, known, strict=True)],
                          pa.float64())], ["id", "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    rows = documents.select(identity.alias("id"), F.col(text).alias("text"),
                            lettered.alias("lettered"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(classified, f"id {kind}, lang_pred string, score double")
