"""Vector columns: which rows are usable, and a search of some rows in all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task holds while it answers queries, the queries that it
# answers before another task takes over, and those it answers at once.
SHARD_ROWS, BLOCK_QUERIES, QUERIES_AT_ONCE = 4_096, 16_384, 256


def usable(vector: Column, components: int, limit: float = float("inf")) -> Column:
    """Whether a vector has so many components, all numbers below limit in size."""
    below = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False)))
    return F.coalesce((F.size(vector) == components) & below, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, components: int) -> np.ndarray:
    """A column of usable vectors, one row each, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_in_blocks(rows: DataFrame, queries: DataFrame, build: Callable[[pa.Table], object],
                     find: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Answer every query from all rows, a bounded number of both at a time.

    rows and queries share some columns. build makes an index of up to about
    SHARD_ROWS rows, and find answers a few queries from it; what it returns
    holds for these rows only and is merged with best_per_query. Both tables
    are read several times.
    """
    shards = rows.count() // SHARD_ROWS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, mine: int, other: int) -> tuple[Column, Column]:
        return F.pmod(F.monotonically_increasing_id(), F.lit(mine)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)).cast("array<bigint>"))

    shard, block = dealt(rows, shards, blocks)
    held = rows.select("*", shard.alias("shard")).select("*", block.alias("block"), F.lit(False).alias("asks"))
    block, shard = dealt(queries, blocks, shards)
    asked = queries.select("*", block.alias("block")).select("*", shard.alias("shard"), F.lit(True).alias("asks"))
    meeting = (held.unionByName(asked, allowMissingColumns=True)
               .withColumn("meeting", F.col("block") * shards + F.col("shard")).drop("block", "shard"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of every meeting, the rows come before the queries.
        current, waiting, index = None, [], None
        for batch in batches:
            number = batch.column("meeting").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (asks[1:] != asks[:-1]))) if len(number) else []
            for start, end in zip(cuts, [*cuts[1:], len(number)]):
                part = batch.slice(start, end - start)
                if not asks[start]:
                    if number[start] != current:
                        current, waiting, index = number[start], [], None
                    waiting.append(part)
                elif number[start] == current:
                    index = index or build(pa.Table.from_batches(waiting))
                    waiting = []
                    for first in range(0, part.num_rows, QUERIES_AT_ONCE):
                        yield find(index, part.slice(first, QUERIES_AT_ONCE))

    return (meeting.repartitionByRange(shards * blocks, "meeting").sortWithinPartitions("meeting", "asks")
            .mapInArrow(answer, schema))


def best_per_query(found: DataFrame, most: int) -> DataFrame:
    """The highest scores of each query, ties by smaller key, with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found_key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
