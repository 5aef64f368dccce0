"""Exact percentiles that hold up under skew.

An exact percentile needs, per group, the values at two ranks. Holding all
of a group's values in one task (as a per-group sort or an in-memory
percentile buffer does) fails when one city or country carries a large share
of the rows. Here the rows are first reduced to (group, value, copies) with a
map-side partial aggregate, so a group costs one row per distinct value, and
only those rows are ranked. Latencies are whole milliseconds or microseconds,
so their distinct values per group are bounded by the value range, not by
the number of tests; within that, ranking works bucket by bucket (see
`percentile_from_counts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def value_counts(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """(keys..., measure, value, copies): rows unpivoted and counted.

    NULL values are kept as their own row so that a group whose values are all
    NULL still appears; they count toward no rank.
    """
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("value"))
        for name, col in measures.items()])).alias("_s")).select(*keys, "_s.measure", "_s.value")
    return stacked.groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("copies"))


def _null_safe(cols: list[str], left: str, right: str):
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def percentile_from_counts(counts: DataFrame, keys: list[str], q: float,
                           widths: dict[str, float] | None = None) -> DataFrame:
    """(keys..., measure, value_at_q): the continuous percentile q per group.

    With n non-NULL values sorted, the position is (n - 1) * q; the result
    interpolates linearly between the values at its floor and ceiling, and is
    NULL when n = 0.

    Ranks are computed in two levels so that no window partition holds more
    than one bucket of distinct values: values fall in buckets of `widths`
    [measure] (default 1.0); a window over each group's buckets gives the
    copies before every bucket, and a window within each bucket ranks its
    distinct values. A bucket of width w over values with d decimals holds at
    most w * 10**d distinct values, however skewed the group.
    """
    widths = widths or {}
    group = [*keys, "measure"]
    width = F.lit(1.0)
    for m, w in widths.items():
        width = F.when(F.col("measure") == F.lit(m), F.lit(float(w))).otherwise(width)
    no_bucket = F.lit(-(2 ** 62)).cast("bigint")
    copies = F.when(F.col("value").isNotNull(), F.col("copies")).otherwise(F.lit(0))
    c = counts.select(*group, "value", copies.alias("_copies"),
                      F.coalesce(F.floor(F.col("value") / width), no_bucket).alias("_bucket"))

    per_bucket = c.groupBy(*group, "_bucket").agg(F.sum("_copies").alias("_bcopies"))
    ordered = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.select(
        *group, "_bucket",
        (F.sum("_bcopies").over(ordered) - F.col("_bcopies")).alias("_before"),
        F.sum("_bcopies").over(Window.partitionBy(*group)).alias("_n"))

    joined = c.alias("c").join(per_bucket.alias("b"),
                               _null_safe([*group, "_bucket"], "c", "b"), "inner")
    joined = joined.select(*[F.col(f"c.{k}").alias(k) for k in group], F.col("c._bucket"),
                           F.col("c.value"), F.col("c._copies"), F.col("b._before"),
                           F.col("b._n"))
    within = Window.partitionBy(*group, "_bucket").orderBy(
        F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow)
    ranked = joined.withColumn("_upto", F.col("_before") + F.sum("_copies").over(within))

    pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(q)
    lo_rank = F.floor(pos) + F.lit(1)
    hi_rank = F.ceil(pos) + F.lit(1)

    def holds(rank):
        return (F.col("_copies") > 0) & (F.col("_upto") - F.col("_copies") < rank) & (
            rank <= F.col("_upto"))

    picked = ranked.groupBy(*group).agg(
        F.max(F.when(holds(lo_rank), F.col("value"))).alias("_lo"),
        F.max(F.when(holds(hi_rank), F.col("value"))).alias("_hi"),
        F.max(pos).alias("_pos"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return picked.select(
        *group, (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value_at_q"))


def pivot_measures(per_measure: DataFrame, keys: list[str], value: str,
                   names: dict[str, str]) -> DataFrame:
    """One row per group with one column per measure (`names`: measure → column)."""
    return per_measure.groupBy(*keys).agg(*[
        F.max(F.when(F.col("measure") == F.lit(m), F.col(value))).alias(out)
        for m, out in names.items()])


def exact_percentiles(df: DataFrame, keys: list[str], measures: dict[str, str], q: float,
                      names: dict[str, str], widths: dict[str, float] | None = None
                      ) -> DataFrame:
    """Continuous percentile q of several columns per group, one row per group."""
    counts = value_counts(df, keys, measures)
    return pivot_measures(percentile_from_counts(counts, keys, q, widths), keys, "value_at_q",
                          names)
