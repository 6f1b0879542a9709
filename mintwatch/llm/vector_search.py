"""Nearest vectors by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into its leaf.
A query visits leaves in the order of a priority queue over the tree, nearest
first, and as many as the wanted recall took on the sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.session import stored

BRANCHES = 8
LEAF = 48
# Vectors of a leaf that meet its queries in one task.
_BLOCK = 4096
# More than the rounding errors of a cosine; what is so near to the last place is looked at exactly.
_DOUBT = 1e-9
# Pairs of vectors whose exact cosines are computed at once.
_PAIRS = 65_536


class KMeansTree:
    """Nodes with unit centres; leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, seed: int = 11):
        self.children: list[list[int]] = []
        self.centres: list[np.ndarray] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(points, points.mean(axis=0), np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(centre)
        self.leaf.append(-1)
        groups = _k_means(points, rng) if len(points) > LEAF else []
        if len(groups) > 1:
            self.children[node] = [self._grow(part, mean, rng) for part, mean in groups]
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Each point's leaf: the nearest child, level by level."""
        out, todo = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            kids = self.children[node]
            if not kids:
                out[rows] = self.leaf[node]
                continue
            nearest = (points[rows] @ np.stack([self.centres[k] for k in kids]).T).argmax(axis=1)
            todo += [(k, rows[nearest == i]) for i, k in enumerate(kids) if (nearest == i).any()]
        return out

    def visit(self, point: np.ndarray) -> Iterator[int]:
        """Leaves from the best one on: the open branch nearest to the point
        is always followed next."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while kids := self.children[node]:
                near = np.stack([self.centres[k] for k in kids]) @ point
                best = int(near.argmax())
                for i, k in enumerate(kids):
                    if i != best:
                        heapq.heappush(queue, (-float(near[i]), k))
                node = kids[best]
            yield self.leaf[node]


def _k_means(points: np.ndarray, rng: np.random.Generator) -> list:
    centres = points[rng.choice(len(points), BRANCHES, replace=False)]
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        groups = [points[nearest == k] for k in range(BRANCHES)]
        groups = [g for g in groups if len(g)]
        centres = np.stack([_unit(g.mean(axis=0, keepdims=True))[0] for g in groups])
    return list(zip(groups, centres, strict=True))


def _unit(points: np.ndarray) -> np.ndarray:
    """The points' directions."""
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)


def leaves_for_recall(tree: KMeansTree, sample: np.ndarray, k: int, recall: float,
                      trials: int = 300) -> int:
    """Leaves to visit so that the sample's own neighbours reach ``recall``."""
    leaf_of, asked = tree.assign(sample), sample[:: max(1, len(sample) // trials)]
    needed = []
    for point in asked:
        order = {leaf: i for i, leaf in enumerate(tree.visit(point), 1)}
        near = sample @ point
        needed += [order[leaf_of[i]] for i in np.argsort(-near)[1:k + 1]]
    return int(np.quantile(needed, recall, method="higher")) if needed else tree.leaves


def _matrix(column: Iterable) -> np.ndarray:
    """Vectors scaled to a largest component of 1 or -1. Exact multiples of a vector become
    equal, since a quotient is rounded once, and so have the same cosine with any other."""
    points = np.stack([np.asarray(v, np.float64) for v in column])
    return points / np.abs(points).max(axis=1, keepdims=True)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / np.sqrt((a ** 2).sum(axis=1) * (b ** 2).sum(axis=1))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query its ``k`` nearest of a leaf's rows, by exact cosine, ties to the
    smaller id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query": [], "found": [], "score": []})
    kept, vectors, ids = [], _matrix(rows["vector"]), rows["first_id"].to_numpy()
    unit, k = _unit(vectors), min(k, len(ids))
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked = _matrix(part["vector"])
        near = _unit(asked) @ unit.T
        at, close = np.nonzero(near >= np.partition(near, -k, axis=1)[:, [-k]] - _DOUBT)
        score = np.concatenate([_cosines(vectors[close[i:i + _PAIRS]], asked[at[i:i + _PAIRS]])
                                for i in range(0, len(at), _PAIRS)])
        order = np.lexsort((ids[close], -score, at))
        top = order[np.arange(len(at)) - np.searchsorted(at, at) < k]
        kept.append(pd.DataFrame({"query": part["query"].to_numpy()[at[top]],
                                  "found": ids[close[top]], "score": score[top]}))
    return pd.concat(kept)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                    embedding: str = "embedding", recall: float = 0.98, sample: int = 20_000
                    ) -> DataFrame:
    """The ``k`` nearest other rows of each query by cosine.

    ``queries`` holds rows of ``vectors``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, nearest first, ties to the smaller id; all
    other rows if there are fewer than ``k``. Exact multiples of a vector tie.
    Vectors that are NULL, empty, zero or hold a NULL, NaN or infinity take no
    part, nor do NULL ids. Rows equal in id and vector count as one. All vectors
    must have one length.

    The tree is fitted on at most ``sample`` distinct vectors, those with the
    smallest hashes. Equal vectors are indexed once, with their ``k + 1``
    smallest ids, since no query needs more. A leaf is split into blocks, so
    its size doesn't matter to a task.
    """
    def valid(df: DataFrame) -> DataFrame:
        values = F.col(embedding)
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                          & (F.abs(x) != F.lit(float("inf"))))
        return df.where(F.col(vec_id).isNotNull() & finite & F.exists(values, lambda x: x != 0)
                        ).select(F.col(vec_id).cast("long").alias("id"), values.alias("vector"))

    copies = Window.partitionBy("vector").orderBy("id")
    ranked = valid(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= k + 1)
    distinct = stored(ranked.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                      .withColumn("first_id", F.col("ids")[0]), "vector-distinct")
    fitted = distinct.orderBy(F.xxhash64("vector"), "first_id").limit(sample).select("vector")
    points = [r.vector for r in fitted.collect()]
    if not points:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    unit = _unit(_matrix(points))
    tree = KMeansTree(unit)
    visits = leaves_for_recall(tree, unit, k, recall)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(_unit(_matrix(batch["vector"]))))

    kind = distinct.schema["vector"].dataType.simpleString()
    indexed = stored(distinct.select("first_id", "vector").mapInPandas(
        placed, f"first_id long, vector {kind}, leaf int"), "vector-leaves")
    sizes = {r.leaf: r.n for r in indexed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
             .collect()}

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each block of each leaf to visit; more leaves than usual
        where those hold too few vectors."""
        for batch in batches:
            for query, vector in zip(batch["query"], batch["vector"], strict=True):
                held, rows = 0, []
                for turn, leaf in enumerate(tree.visit(_unit(_matrix([vector]))[0]), 1):
                    held += sizes.get(leaf, 0)
                    rows += [(leaf, b) for b in range(-(-sizes.get(leaf, 0) // _BLOCK))]
                    if turn >= visits and held > k:
                        break
                yield pd.DataFrame(rows, columns=["leaf", "block"]).assign(query=query)

    asked = stored(valid(queries).distinct().join(
        distinct.select("vector", F.col("first_id").alias("query")), "vector"), "vector-queries")
    unique = asked.select("query", "vector").distinct()
    routes = unique.mapInPandas(routed, "leaf int, block int, query long").join(unique, "query")
    counted = vectors.sparkSession.createDataFrame(
        [(leaf, -(-n // _BLOCK)) for leaf, n in sizes.items()], "leaf int, blocks int")
    spread = indexed.join(F.broadcast(counted), "leaf").select(
        "first_id", "vector", "leaf",
        F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int").alias("block"))
    found = (routes.groupBy("leaf", "block").cogroup(spread.groupBy("leaf", "block"))
             .applyInPandas(lambda q, r: _best(q, r, k + 1),
                            "query long, found long, score double"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    short = found.withColumn("turn", F.row_number().over(nearest)).where(F.col("turn") <= k + 1)
    named = (short.join(distinct.select(F.col("first_id").alias("found"), "ids"), "found")
             .join(asked.select(F.col("id").alias("query_id"), "query"), "query")
             .select("query_id", "score", F.explode("ids").alias("vec_id"))
             .where("query_id != vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
