"""Find approximate nearest neighbours with a hash-prefix forest.

Every tree of the forest gives each vector a long string of bits, one for the
side of each random plane that it lies on, and keeps the strings in a sorted
array, so that all vectors sharing a prefix are neighbours in it. A query
looks at the vectors that share a prefix with it in some tree. The prefix is
the longest for which a vector nearer than those found would most probably
have been among them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import landed
from pingframe.llm.vectors import best_per_query, matrix, search_in_blocks, usable

TREES, BITS, SEED = 48, 32, 13
# The least probability with which each neighbour is to be looked at.
CERTAINTY = 0.93
# Cosines this close are told apart by the same sum in the same order.
NEAR = 1e-9


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of a with one vector; equal rows give equal results."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum())


class Forest:
    """Vectors of one length, of which none is zero, in TREES sorted arrays."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.planes = np.random.default_rng(SEED).normal(size=(vectors.shape[1], TREES * BITS))
        strings = self.strings(vectors)
        order = np.argsort(strings, axis=0, kind="stable")
        self.order, self.sorted = order.T.ravel(), np.take_along_axis(strings, order, axis=0).T.ravel()

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as a number that begins
        with the tree's, so that the trees lie one after another when sorted."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (np.arange(TREES) << BITS) + (sides @ 2.0 ** np.arange(BITS - 1, -1, -1)).astype(np.int64)

    def sharing(self, strings: np.ndarray, length: int) -> np.ndarray:
        """Whether each vector shares a prefix of this length with one query's
        strings in some tree."""
        low = strings >> (BITS - length) << (BITS - length)
        start, end = np.searchsorted(self.sorted, [low, low + (1 << (BITS - length))])
        sizes = end - start
        places = np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        shared = np.zeros(len(self.keys), dtype=bool)
        shared[self.order[places]] = True
        return shared

    def candidates(self, strings: np.ndarray, unit: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
        """The vectors among which one query's nearest are, of those in others."""
        cosine = np.full(len(self.keys), np.nan)

        def reach(length: int) -> tuple[np.ndarray, float | None]:
            """The vectors within reach and the cosine of the last one wanted."""
            found = np.flatnonzero(self.sharing(strings, length) & others)
            new = found[np.isnan(cosine[found])]
            cosine[new] = self.unit[new] @ unit
            return found, np.partition(cosine[found], -most)[-most] if len(found) >= most else None

        def suffices(length: int) -> bool:
            last = reach(length)[1]
            return last is not None and chance(last, length) >= CERTAINTY

        # A shorter prefix finds more vectors, and each more probably, so the
        # longest one that suffices is found by halving.
        found, last = reach(bisect_left(range(1, BITS + 1), True, key=lambda length: not suffices(length)))
        return found if last is None else found[cosine[found] >= last - NEAR]

    def nearest(self, keys: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, key and cosine of the nearest vectors of other keys."""
        strings, results = self.strings(vectors), []
        for query, vector in enumerate(vectors):
            found = self.candidates(strings[query], vector / np.linalg.norm(vector), self.keys != keys[query], most)
            exact = cosines(self.vectors[found], vector)
            best = np.lexsort((self.keys[found], -exact))[:most]
            results.append((np.full(len(best), query), self.keys[found[best]], exact[best]))
        return tuple(np.concatenate(part) for part in zip(*results))


def chance(cosine: float, length: int) -> float:
    """How probably two vectors share a prefix of this length in some tree."""
    side = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return 1 - (1 - side ** length) ** TREES


def nearest_vectors(vectors: DataFrame, asked: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding",
                    most: int = 5, components: int = 64) -> DataFrame:
    """The nearest vectors, by cosine, of every query.

    asked: a condition on the key column that chooses the queries. Returns
    query_id, rank (from 1), the key and score (the cosine) of up to `most`
    vectors of other keys, nearest first, ties by smaller key. Each one is
    found with a probability of about CERTAINTY or more; scores are exact, and
    few vectors are all looked at.

    Rows with a null key and vectors that are null, zero, of another number of
    components or with null or infinite ones take no part. Repeated rows are
    found as often as they occur; a repeated query is answered each time.
    """
    kept = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    rows = kept.filter(F.col("key").isNotNull() & usable(F.col("vector"), components)
                       & F.exists("vector", lambda x: x != 0)).checkpoint()
    queries = rows.filter(asked(F.col("key"))).withColumn("query", F.monotonically_increasing_id()).checkpoint()

    def build(table: pa.Table) -> Forest:
        return Forest(table.column("key").to_numpy(), matrix(table.column("vector"), components))

    def find(forest: Forest, batch: pa.RecordBatch) -> pa.RecordBatch:
        query, found, score = forest.nearest(batch.column("key").to_numpy(), matrix(batch.column("vector"), components), most)
        return pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(query)), pa.array(found), pa.array(score)],
                                          names=["query", "found_key", "score"])

    found = search_in_blocks(rows, queries, build, find, "query long, found_key long, score double")
    return (best_per_query(found, most).join(queries.select("query", F.col("key").alias("query_id")), "query")
            .select("query_id", "rank", F.col("found_key").alias(key), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every fiftieth landed one."""
    return nearest_vectors(landed(spark, folder, "embeddings"), lambda key: key % 50 == 0)
