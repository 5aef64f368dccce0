"""Pair each row with the one nearest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingframe.operators.common import smallest_per_key


def nearest_in_time(rows: DataFrame, others: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """rows with the nearest of others in `other`, a struct of its values.

    rows and others have keys (compared exactly, NULL equal to NULL) and
    test_time; others also have uuid. At most `minutes` may lie between the
    two. Of equally near ones the earlier wins, then the lowest uuid; `other`
    is NULL where none is near enough.

    Time is cut into slots of `minutes`. The nearest one lies in the row's own
    slot, or is the last of the slot before or the first of the next one, so a
    task orders one key's rows of one slot at a time, however busy the key.
    """
    reach = minutes * 60_000_000
    width = max(reach, 1)
    at = F.unix_micros("test_time")
    slot = F.expr(f"(unix_micros(test_time) - pmod(unix_micros(test_time), {width}L)) div {width}L")
    values = [c for c in others.columns if c not in keys]
    single = smallest_per_key(others, [*keys, "test_time"], ["uuid"]).withColumn("_slot", slot)
    other = single.select(*keys, "_slot", at.alias("_at"), F.struct(*values).alias("_other"))
    ends = other.groupBy(*keys, "_slot").agg(F.max_by("_other", "_at").alias("last"), F.max("_at").alias("last_at"),
                                             F.min_by("_other", "_at").alias("first"), F.min("_at").alias("first_at"))
    candidates = (other.unionByName(ends.select(*keys, (F.col("_slot") + 1).alias("_slot"), F.col("last_at").alias("_at"),
                                                F.col("last").alias("_other")))
                  .unionByName(ends.select(*keys, (F.col("_slot") - 1).alias("_slot"), F.col("first_at").alias("_at"),
                                           F.col("first").alias("_other"))))
    asking = rows.select(*keys, slot.alias("_slot"), at.alias("_at"), F.struct(*rows.columns).alias("_row"))
    by_time = Window.partitionBy(*keys, "_slot").orderBy("_at")
    # Rows of the same time are peers in a range, so each sees the others.
    before = F.last("_other", ignorenulls=True).over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("_other", ignorenulls=True).over(by_time.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    seen = (candidates.unionByName(asking, allowMissingColumns=True)
            .withColumns({"_before": before, "_after": after}).where(F.col("_row").isNotNull()))
    back = F.col("_at") - F.unix_micros("_before.test_time")
    ahead = F.unix_micros("_after.test_time") - F.col("_at")
    nearest = (F.when((back <= reach) & (ahead.isNull() | (back <= ahead)), F.col("_before"))
               .when(ahead <= reach, F.col("_after")))
    return seen.select("_row.*", nearest.alias("other"))
