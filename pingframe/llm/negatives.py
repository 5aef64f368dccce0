"""Mine hard negatives: vectors of another label that score nearly as high as
an anchor's positives.

Scores are inner products. One further component gives all candidates the same
norm, so that they lie on a sphere and the angle to a vector alone decides its
score. A cover tree over them knows, for every node, the widest angle to
anything below it. This bounds the scores below a node, and a descent that
opens the most promising nodes first leaves out those whose bounds lie outside
the wanted scores.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingframe.llm.centroids import LARGEST, STEPS
from pingframe.llm.vectors import best_per_query, matrix, products, search_in_blocks, usable

# A node's children cover it in caps of this share of its angle.
SHRINK = 0.5
# Room for rounding in bounds, relative to the largest possible score.
SLACK = 1e-6
# Points that are tried as centers of caps together.
CENTERS_AT_ONCE = 256
NONE = np.iinfo(np.int64).min

FOUND = "query long, found_key long, score long"


class CoverTree:
    """Whole-number vectors in nested caps of a sphere.

    A node stands for a point and, at reach or less from it, all points below.
    Its children are the point itself, with a cap of SHRINK times the angle,
    and further points outside that cap with caps of their own. first marks
    the one node of each point at which it is scored.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        values = points.astype(np.float64)
        square = (values ** 2).sum(axis=1)
        self.norm = float(np.sqrt(square.max(initial=0))) or 1.0
        lifted = np.column_stack([values, np.sqrt(np.maximum(self.norm ** 2 - square, 0))]) / self.norm
        self.children: dict[int, np.ndarray] = {}
        point, reach, first = [0], [0.0], [True]
        # A node, the points below it, and their angles to it.
        waiting = [(0, np.arange(1, len(points)), np.arccos(np.clip(lifted[1:] @ lifted[0], -1, 1)))]
        while waiting:
            node, below, angle = waiting.pop()
            if not len(below):
                continue
            reach[node] = angle.max()
            cap = reach[node] * SHRINK
            near = (angle <= cap) & (reach[node] > SLACK)
            parts = [(point[node], below[near], angle[near])] if near.any() else []
            parts += _caps(lifted, below[~near], cap if reach[node] > SLACK else -1.0)
            self.children[node] = np.arange(len(point), len(point) + len(parts))
            for center, *inside in parts:
                waiting.append((len(point), *inside))
                first.append(center != point[node])
                point.append(center)
                reach.append(0.0)
        self.point, self.reach, self.first = np.array(point), np.array(reach), np.array(first)
        self.inner = np.isin(np.arange(len(point)), list(self.children))

    def bounds(self, scores: np.ndarray, nodes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score below nodes, from queries' scores there."""
        most = lengths[:, None] * self.norm
        angle = np.arccos(np.clip(scores / np.maximum(most, 1e-9), -1, 1))
        reach = self.reach[nodes]
        return (most * (np.cos(np.minimum(angle + reach, np.pi)) - SLACK) - 1, most * (np.cos(np.maximum(angle - reach, 0)) + SLACK) + 1)


def _caps(lifted: np.ndarray, points: np.ndarray, cap: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Cover points by caps around some of them, none inside an earlier cap:
    center, the other points inside, and their angles to it. A negative cap
    holds its center only."""
    found, left = [], np.ones(len(points), dtype=bool)
    for start in range(0, len(points), CENTERS_AT_ONCE):
        open_to = start + np.flatnonzero(left[start:start + CENTERS_AT_ONCE])
        angles = np.arccos(np.clip(lifted[points[open_to]] @ lifted[points].T, -1, 1))
        for center, angle in zip(open_to, angles):
            if left[center]:
                left[center] = False
                inside = np.flatnonzero(left & (angle <= cap))
                left[inside] = False
                found.append((points[center], points[inside], angle[inside]))
    return found


class Best:
    """The highest scores so far of several queries, ties by smaller key."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.query, self.key, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(queries, NONE)

    def add(self, query: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, key, score = (np.concatenate(p) for p in ((self.query, query), (self.key, key), (self.score, score)))
        order = np.lexsort((key, -score, query))
        query = query[order]
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        kept = place < self.most
        self.query, self.key, self.score = query[kept], key[order][kept], score[order][kept]
        full = place[kept] == self.most - 1
        self.least[self.query[full]] = self.score[full]


def _tree(rows: pa.Table, components: int) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    numbers = matrix(rows.column("vector"), components).astype(np.int64)
    return CoverTree(numbers), rows.column("key").to_numpy(), rows.column("label").to_numpy()


def descend(tree: CoverTree, keys: np.ndarray, labels: np.ndarray, queries: np.ndarray, anchors: np.ndarray, wanted: np.ndarray,
            same: bool, low: np.ndarray, high: np.ndarray, most: int) -> Best:
    """Per query, its highest scores from low to high among the tree's points of
    the same label, or of others. An anchor is no match of its own."""
    best, lengths = Best(len(queries), most), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    opened = 0

    def visit(active: np.ndarray, nodes: np.ndarray) -> None:
        """Score nodes exactly, and queue those that may have better ones below."""
        nonlocal opened
        points = tree.point[nodes]
        scores = products(queries[active], tree.points[points])
        fits = ((labels[points] == wanted[active][:, None]) == same) & (keys[points] != anchors[active][:, None]) & tree.first[nodes]
        fits &= (scores >= np.maximum(low, best.least)[active][:, None]) & (scores <= high[active][:, None])
        query, place = np.nonzero(fits)
        best.add(active[query], keys[points[place]], scores[query, place])
        inner = np.flatnonzero(tree.inner[nodes])
        lowest, highest = tree.bounds(scores[:, inner], nodes[inner], lengths[active])
        for i, node in enumerate(nodes[inner]):
            opened += 1
            heapq.heappush(waiting, (-highest[:, i].max(), opened, node, active, lowest[:, i], highest[:, i]))

    waiting: list[tuple] = []
    if len(queries):
        visit(np.arange(len(queries)), np.zeros(1, dtype=np.int64))
    while waiting:
        _, _, node, active, lowest, highest = heapq.heappop(waiting)
        open_to = (highest >= np.maximum(low, best.least)[active]) & (lowest <= high[active])
        if open_to.any():
            visit(active[open_to], tree.children[node])
    return best


def _search(rows: DataFrame, queries: DataFrame, components: int, same: bool, most: int) -> DataFrame:
    """query, found_key, score and rank of every query's matches."""
    def find(index, batch: pa.RecordBatch) -> pa.RecordBatch:
        def column(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False)

        asked = matrix(batch.column("vector"), components).astype(np.int64)
        best = descend(*index, asked, column("key"), column("label"), same, column("low"), column("high"), most)
        return pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(best.query)), pa.array(best.key), pa.array(best.score)],
                                          names=["query", "found_key", "score"])

    return best_per_query(search_in_blocks(rows, queries, lambda table: _tree(table, components), find, FOUND), most)


def mine_negatives(vectors: DataFrame, anchors: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), components: int = 64) -> DataFrame:
    """Hard negatives of every anchor and positive.

    anchors: a condition on the key column that chooses the anchors. An
    anchor's positives are the other vectors of its label that score highest;
    a positive's negatives are the highest vectors of other labels whose score
    is within window, in percent of the positive's. Components are rounded
    down to whole steps (see centroids), so that scores are exact; ties go to
    the smaller key. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null key or label and vectors that are null, of another number
    of components or with null, infinite or too large ones take no part. Rows
    that repeat an anchor's key are not among its matches; a repeated anchor
    gives its results as often as it occurs. A positive with a negative score
    has no negatives.
    """
    kept = (vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
            .filter(F.col("key").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"), components, LARGEST)))
    rows = kept.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS))).checkpoint()
    open_range = {"low": F.lit(int(NONE)), "high": F.lit(int(np.iinfo(np.int64).max))}
    asked = rows.filter(anchors(F.col("key"))).withColumn("query", F.monotonically_increasing_id()).checkpoint()
    found = (_search(rows, asked.withColumns(open_range), components, True, positives)
             .select("query", F.col("found_key").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")

    def percent(value: Column, share: int) -> Column:
        """share percent of a whole number, rounded down."""
        return ((value * share - F.pmod(value * share, F.lit(100))) / 100).cast("long")

    pairs = (asked.withColumnRenamed("query", "anchor_row").join(found.withColumnRenamed("query", "anchor_row"), "anchor_row")
             .withColumn("query", F.monotonically_increasing_id())
             .withColumn("low", -percent(-score, window[0])).withColumn("high", percent(score, window[1])).checkpoint())
    mined = _search(rows, pairs.select("query", "key", "label", "vector", "low", "high"), components, False, negatives)
    return (pairs.select("query", F.col("key").alias("anchor_id"), "positive_id", "positive_score").join(mined, "query")
            .select("anchor_id", "positive_id", "rank", F.col("found_key").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
