"""Reports over the raw feeds: scans, samples, filters and flattening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.constants import CF_SOURCE, NDT_SOURCE
from pingframe.operators import feeds
from pingframe.operators.common import lookup
from pingframe.operators.facts import narrow_metrics
from pingframe.plans.args import as_day
from pingframe.plans.context import Context
from pingframe.schemas import CF_FLAT_COLUMNS, NDT_FLAT_COLUMNS
from pingframe.sources import feeds as scans
from pingframe.sources.landed import Landed


def scan_ndt(spark: SparkSession, root: str, first: str | dt.date | None = None,
             last: str | dt.date | None = None) -> DataFrame:
    """First-feed leaf columns for landing days in [first, last]."""
    return scans.scan_ndt(Landed(spark, root).ndt_raw(), as_day(first), as_day(last))


def scan_cf(spark: SparkSession, root: str, first: str | dt.date | None = None,
            last: str | dt.date | None = None, by: str = "date") -> DataFrame:
    """Second-feed leaf columns by landing day or by measurement time.

    A missing end of a range of measurement times is the first or last day on
    which either feed landed.
    """
    a, b = as_day(first), as_day(last)
    if by == "time" and (a is None or b is None):
        lo, hi = Context(spark, root).feed_span()
        a, b = a or lo, b or hi
    return scans.scan_cf(Landed(spark, root).cf_raw(), a, b, by)


def last_sample(spark: SparkSession, root: str) -> DataFrame:
    """RTT and RTTVar of the last sample of each direction, per first-feed row."""
    return feeds.ndt_last_samples(Landed(spark, root).ndt_raw())


def array_median(spark: SparkSession, root: str) -> DataFrame:
    """Lower-middle medians of the second feed's four sample arrays, per row."""
    return feeds.cf_medians(Landed(spark, root).cf_raw())


def ndt_quality_filter(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ndt_quality_filter(Landed(spark, root).ndt_raw()).select(
        "date", F.col("a.UUID").alias("uuid"))


def cf_quality_filter(spark: SparkSession, root: str) -> DataFrame:
    return feeds.cf_quality_filter(Landed(spark, root).cf_raw()).select(
        "date", F.col("measurementUUID").alias("uuid"))


def ndt_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Passing first-feed tests as typed rows in the stored units and types."""
    return narrow_metrics(feeds.ndt_normalize(Landed(spark, root).ndt_raw())).select(
        *NDT_FLAT_COLUMNS)


def cf_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Passing second-feed tests as typed rows in the stored units and types."""
    return narrow_metrics(feeds.cf_normalize(Landed(spark, root).cf_raw())).select(
        *CF_FLAT_COLUMNS)


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Both flattened feeds stacked, with '' turned into NULL in text columns."""
    landed = Landed(spark, root)
    return narrow_metrics(feeds.blank_feeds_to_null(
        feeds.ndt_normalize(landed.ndt_raw()), feeds.cf_normalize(landed.cf_raw())))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: rows, rows landed after their test's UTC day,
    and the largest delay in days."""
    landed = Landed(spark, root)
    rows = (landed.ndt_raw().select(F.lit(NDT_SOURCE).alias("data_source"), "date",
                                    F.col("a.TestTime").alias("t"))
            .unionByName(landed.cf_raw().select(F.lit(CF_SOURCE).alias("data_source"), "date",
                                                F.col("measurementTime").alias("t"))))
    delay = F.datediff(F.col("date"), F.to_date("t"))
    return rows.groupBy("data_source", "date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).cast("int").alias("max_delay_days"))


def duplicate_uuid_audit(spark: SparkSession, root: str) -> DataFrame:
    """Test ids occurring more than once in a feed: copies, landing days,
    whether the copies differ, and whether the id occurs in the other feed.

    Ids are counted on the key column alone; only the repeated ids' rows are
    then compared whole (the repeated-id list is broadcast when proven small).
    """
    landed = Landed(spark, root)
    ndt = landed.ndt_raw().withColumn("_uuid", F.col("a.UUID")).where(F.col("_uuid").isNotNull())
    cf = (landed.cf_raw().withColumn("_uuid", F.col("measurementUUID"))
          .where(F.col("_uuid").isNotNull()))

    def audit(feed: DataFrame, other: DataFrame, label: str) -> DataFrame:
        repeated = lookup(feed.groupBy("_uuid")
                          .agg(F.count(F.lit(1)).alias("copies"),
                               F.count_distinct("date").alias("landing_days"))
                          .where(F.col("copies") > 1))
        # All copies are equal exactly when the smallest and largest whole row
        # agree; both are partial aggregates, so only repeated ids' rows move.
        whole = F.struct(*[F.col(c) for c in feed.columns if c != "_uuid"])
        spread = (feed.join(repeated.select("_uuid"), "_uuid", "left_semi")
                  .groupBy("_uuid").agg((F.min(whole) != F.max(whole)).alias("differing")))
        elsewhere = (other.select("_uuid").join(repeated.select("_uuid"), "_uuid", "left_semi")
                     .distinct().withColumn("_there", F.lit(True)))
        return (repeated.join(spread, "_uuid", "left").join(elsewhere, "_uuid", "left")
                .select(F.lit(label).alias("data_source"), F.col("_uuid").alias("uuid"),
                        "copies", "landing_days", "differing",
                        F.coalesce(F.col("_there"), F.lit(False)).alias("in_other_feed")))

    return audit(ndt, cf, NDT_SOURCE).unionByName(audit(cf, ndt, CF_SOURCE))
