"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType
from pyspark.sql.window import Window

from pingframe.constants import STARLINK, STARLINK_ASN, TERRESTRIAL

# Lookups at or below this many rows and bytes are broadcast to every task;
# larger ones are joined with a shuffle, where adaptive execution splits skewed
# keys.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 100_000_000


def filled(c: Column) -> Column:
    """Neither NULL nor ''."""
    return c.isNotNull() & (c != F.lit(""))


def cohort_of(asn: Column) -> Column:
    """'starlink' for the satellite network, 'terrestrial' for any other."""
    return F.when(asn == F.lit(STARLINK_ASN), F.lit(STARLINK)).otherwise(F.lit(TERRESTRIAL))


def lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Prepare a lookup for joining: broadcast it when its size is proven small.

    The lookup is checkpointed to the shared checkpoint folder (it is usually
    joined more than once; this computes it once, cuts its lineage out of the
    plans that use it, and survives lost executors) and measured. Above
    `max_rows` or BROADCAST_BYTE_LIMIT it is returned as is, so the join
    shuffles instead of shipping an unbounded table to every task.
    """
    df = df.checkpoint(eager=True)
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(df)
    return df


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes."""
    total = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (ArrayType, MapType, StructType)):
            column = F.to_json(F.struct(column))
        elif not isinstance(kind, (StringType, BinaryType)):
            continue
        total = total + F.coalesce(F.octet_length(column), F.lit(0))
    return total


def smallest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                     keep: list[str] | None = None) -> DataFrame:
    """One row per key: the one whose `order` values, compared left to right
    with NULL lowest, are smallest. Columns named in `order` travel once.

    Runs as an aggregate with map-side partial minimums, so a key with many
    copies never has to be gathered in one place.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in keys]
    named = {c for c in order if isinstance(c, str)}
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in keep if c not in named])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_m"))
            .select(*keys, *[F.col(f"_m.{c}").alias(c) for c in keep]))


def rank_nulls_last(partition: list[str], order: str) -> Column:
    """SQL rank over `partition` by ascending `order`, NULLs last and tied."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_last())
    return F.rank().over(w)
