"""Reports on how latency develops: incidents, lasting changes, and summaries of
any period from stored daily ones."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from pingframe.functions import calendar_periods, utc_day
from pingframe.operators.common import cohort_of
from pingframe.plans.ingest import backfill_range
from pingframe.plans.reports import daily_latency_shift
from pingframe.plans.store import open_warehouse
from pingframe.sources import warehouse as wh

SERIES = ["data_source", "cohort", "client_country_code"]


# -------------------------------------------------------------- incidents

def join_bad_days(daily: DataFrame, least_ratio: float) -> DataFrame:
    """Unbroken runs of days whose latency_ratio is at least least_ratio.

    A series has one row per day, so a window holds no more than its days.
    """
    bad = daily.where(F.col("latency_ratio") >= least_ratio)
    # Days in a row all lie equally far from their row numbers.
    place = F.row_number().over(Window.partitionBy(*SERIES).orderBy("test_date"))
    runs = bad.withColumn("run", F.date_sub("test_date", place))
    peak = F.max(F.struct("latency_ratio", (-F.unix_date("test_date")).alias("earliest"), "test_date"))
    return (runs.groupBy(*SERIES, "run").agg(
        F.min("test_date").alias("first_day"), F.max("test_date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("tests").alias("tests"), peak.alias("peak"))
        .select(*SERIES, "first_day", "last_day", "days", "tests", F.col("peak.latency_ratio").alias("peak_ratio"),
                F.col("peak.test_date").alias("peak_day")))


def latency_incidents(spark: SparkSession, root: str, least_ratio: float = 1.5) -> DataFrame:
    """Each country's degraded days joined into incidents: their length, tests
    and worst day, per source and cohort."""
    return join_bad_days(daily_latency_shift(spark, root), least_ratio)


# ---------------------------------------------------------- change points

def split_series(values: list[float], least_days: int, least_change: float) -> list[int]:
    """Where a series changes its level: the places of the first values after
    each change, in order. A part is split where its running sum strays
    furthest from an even rise."""
    found, parts = [], [(0, len(values))]
    while parts:
        first, end = parts.pop()
        n = end - first
        if n < 2 * least_days:
            continue
        sums = list(accumulate(values[first:end]))
        at = max(range(least_days, n - least_days + 1), key=lambda i: (abs(n * sums[i - 1] - i * sums[-1]), -i))
        before, after = sums[at - 1] / at, (sums[-1] - sums[at - 1]) / (n - at)
        if before != after and abs(after - before) >= least_change * abs(before):
            found.append(first + at)
            parts += [(first, first + at), (first + at, end)]
    return sorted(found)


def find_changes(daily: DataFrame, least_days: int, least_change: float) -> DataFrame:
    """Lasting changes of daily medians, series by series. A series has one
    value per day, so each group is small however many tests there are."""
    schema = (", ".join(f"{c} string" for c in SERIES) + ", change_date date, latency_before_ms double, days_before int, "
              "latency_after_ms double, days_after int")

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("test_date")
        values, days = series["median_download_latency_ms"].tolist(), series["test_date"].tolist()
        cuts = split_series(values, least_days, least_change)
        parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, len(values)])]
        key = series[SERIES].iloc[0].tolist()
        return pd.DataFrame([[*key, days[cut], sum(a) / len(a), len(a), sum(b) / len(b), len(b)]
                             for cut, a, b in zip(cuts, parts, parts[1:])], columns=[field.split()[0] for field in schema.split(", ")])

    values = daily.where(F.col("median_download_latency_ms").isNotNull()).select(*SERIES, "test_date", "median_download_latency_ms")
    return values.groupBy(*SERIES).applyInPandas(changes, schema)


def latency_change_points(spark: SparkSession, root: str, least_days: int = 7, least_change: float = 0.25) -> DataFrame:
    """The days on which a country's latency moved to a lastingly different
    level, per source and cohort, with the levels before and after."""
    return find_changes(daily_latency_shift(spark, root), least_days, least_change)


# ------------------------------------------------------- stored summaries

SUMMARIES = "daily_summaries"
SUMMARY = StructType([
    StructField("test_date", DateType()), *[StructField(c, StringType()) for c in SERIES], StructField("tests", LongType()),
    StructField("cities", BinaryType()), StructField("latencies", BinaryType()), StructField("values", LongType()),
    StructField("day_tests", LongType())])
# Sizes of the sketches: cities are counted within about 2%, ranks within 0.5%.
CITY_SKETCH, LATENCY_SKETCH = 12, 800


def update_summaries(store: wh.Warehouse) -> None:
    """Summarise the days whose facts have grown since they were last summarised.

    A day is summarised anew from its own partition of the fact table, and its
    newest summary counts, so no test is counted twice. The number of stored
    tests per day tells which days have changed.
    """
    facts = store.read(wh.FACTS).withColumns({"test_date": utc_day(F.col("test_time")), "cohort": cohort_of(F.col("asn"))})
    now = facts.groupBy("test_date").agg(F.count(F.lit(1)).alias("day_tests"))
    known = store.read_appended(SUMMARIES, SUMMARY).select("test_date", "day_tests").distinct()
    # One row per day.
    changed = now.join(known, ["test_date", "day_tests"], "left_anti").checkpoint()
    content = F.sum(F.xxhash64("test_date", "day_tests").cast("decimal(38,0)"))
    days = changed.agg(F.min("test_date").alias("first"), F.max("test_date").alias("last"), content.alias("content")).first()
    if days["first"] is None:
        return
    summaries = (facts.where(F.col("test_date").between(days["first"], days["last"])).join(F.broadcast(changed), "test_date")
                 .groupBy("test_date", "day_tests", *SERIES).agg(
                     F.count(F.lit(1)).alias("tests"), F.hll_sketch_agg("client_city", CITY_SKETCH).alias("cities"),
                     F.kll_sketch_agg_bigint(F.col("download_latency_ms").cast("bigint"), LATENCY_SKETCH).alias("latencies"),
                     F.count("download_latency_ms").alias("values")))
    store.append_once(SUMMARIES, str(days["content"]), summaries.select(*SUMMARY.names))


def read_summaries(store: wh.Warehouse) -> DataFrame:
    """The newest summary of every day: facts are only added, so it is the one
    of the most tests."""
    rows = store.read_appended(SUMMARIES, SUMMARY)
    return rows.join(rows.groupBy("test_date").agg(F.max("day_tests").alias("day_tests")), ["test_date", "day_tests"])


def months_and_weeks(days: DataFrame) -> DataFrame:
    """period_start and period_end of every calendar month and every week from
    Monday to Sunday that holds one of the days (test_date)."""
    day, week = F.col("test_date"), F.trunc("test_date", "week")
    periods = F.array(F.struct(F.trunc(day, "month").alias("period_start"), F.last_day(day).alias("period_end")),
                      F.struct(week.alias("period_start"), F.date_add(week, 6).alias("period_end")))
    return days.select(F.explode(periods).alias("period")).select("period.*").distinct()


def summarise_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Merge daily summaries into inclusive day ranges, which may overlap."""
    days = calendar_periods(periods.distinct(), "period_start", "period_end").withColumnRenamed("day", "test_date")
    merged = summaries.join(days, "test_date").groupBy("period_start", "period_end", *SERIES).agg(
        F.sum("tests").alias("tests"), F.hll_union_agg("cities").alias("cities"), F.sum("values").alias("values"),
        F.kll_merge_agg_bigint("latencies", LATENCY_SKETCH).alias("latencies"))

    def quantile(q: float):
        return F.when(F.col("values") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(q))).cast("int")

    return merged.select("period_start", "period_end", *SERIES, "tests", F.hll_sketch_estimate("cities").alias("client_cities"),
                         quantile(0.5).alias("p50_download_latency_ms"), quantile(0.99).alias("p99_download_latency_ms"))


def telemetry_period_summaries(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]] | None = None,
                               warehouse: str | None = None) -> DataFrame:
    """Tests, client cities and latency of any periods (default: all months and
    weeks with tests), answered from stored daily summaries alone. The landed
    days are loaded first, and only days with new facts are summarised."""
    store = open_warehouse(spark, "summaries", warehouse)
    backfill_range(spark, root, warehouse=store.root)
    update_summaries(store)
    summaries = read_summaries(store)
    if periods is None:
        ranges = months_and_weeks(summaries.select("test_date").distinct())
    else:
        ranges = spark.createDataFrame(periods, "period_start date, period_end date")
    return summarise_periods(summaries, ranges)
