"""Reports over the fact table a default backfill leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingframe.constants import STARLINK_ASN
from pingframe.functions import utc_day, utc_month, utc_year
from pingframe.operators.common import cohort_of, lookup
from pingframe.operators.networks import asn_country_rank as rank_networks
from pingframe.operators.pairing import nearest_in_time
from pingframe.operators.percentiles import (
    percentile_from_counts, pivot_measures, value_counts)
from pingframe.plans.context import Context
from pingframe.plans.ingest import backfilled_facts


def _periodized(facts: DataFrame) -> DataFrame:
    return facts.withColumns({
        "cohort": cohort_of(F.col("asn")),
        "year": utc_year(F.col("test_time")),
        "month": utc_month(F.col("test_time")),
    })


def null_safe_join(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    renamed = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                       *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = term if cond is None else cond & term
    return a.join(renamed, cond, "left").drop(*[f"_b_{k}" for k in keys])


def cohort_comparison_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Satellite against terrestrial per country, month and source: tests and
    continuous medians of speed and latency."""
    facts = _periodized(backfilled_facts(Context(spark, root)))
    keys = ["client_country_code", "year", "month", "data_source", "cohort"]
    measures = {"dl_mbps": "download_throughput_mbps", "ul_mbps": "upload_throughput_mbps",
                "dl_ms": "download_latency_ms", "ul_ms": "upload_latency_ms"}
    counts = value_counts(facts, keys, measures).checkpoint()
    # 1-unit rank buckets: at most 100,000 distinct 5-decimal values each.
    medians = pivot_measures(percentile_from_counts(counts, keys, 0.5), keys, "value_at_q", {
        "dl_mbps": "median_download_mbps", "ul_mbps": "median_upload_mbps",
        "dl_ms": "median_download_latency_ms", "ul_ms": "median_upload_latency_ms"})
    tests = (counts.where(F.col("measure") == F.lit("dl_mbps"))
             .groupBy(*keys).agg(F.sum("copies").alias("tests")))
    return null_safe_join(tests, medians, keys).select(
        *keys, "tests", "median_download_mbps", "median_upload_mbps",
        "median_download_latency_ms", "median_upload_latency_ms")


def city_server_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per client city, server and month: tests, lowest and median download
    latency of the stored tests."""
    facts = _periodized(backfilled_facts(Context(spark, root)))
    keys = ["cohort", "year", "month", "client_country_code", "client_city",
            "server_country_code", "server_city"]
    counts = value_counts(facts, keys, {"dl": "download_latency_ms"}).checkpoint()
    medians = pivot_measures(percentile_from_counts(counts, keys, 0.5), keys, "value_at_q",
                             {"dl": "median_download_latency_ms"})
    base = counts.groupBy(*keys).agg(F.sum("copies").alias("tests"),
                                     F.min("value").cast("int").alias("min_download_latency_ms"))
    return null_safe_join(base, medians, keys).select(
        *keys, "tests", "min_download_latency_ms", "median_download_latency_ms")


def asn_test_volume(spark: SparkSession, root: str) -> DataFrame:
    """Stored tests per network, source and month, with the network's name and
    rank within its country."""
    ctx = Context(spark, root)
    facts = _periodized(backfilled_facts(ctx))
    volume = facts.groupBy("asn", "data_source", "year", "month").agg(
        F.count(F.lit(1)).alias("tests"))
    names = lookup(ctx.asn_table.select(F.col("asn").alias("_asn"), "asn_name").join(
        rank_networks(ctx.asn_table).select(F.col("asn").alias("_asn"), "rank_within_country"),
        "_asn"))
    return volume.join(names, F.col("asn").cast("bigint") == F.col("_asn"), "left").select(
        "asn", "data_source", "year", "month", "tests", "asn_name", "rank_within_country")


def latency_quantiles_approx(spark: SparkSession, root: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of latency per source, cohort,
    country and month (relative rank error about 1 / accuracy), with exact
    counts."""
    facts = _periodized(backfilled_facts(Context(spark, root)))
    qs = F.array(F.lit(0.5), F.lit(0.99))
    out = facts.groupBy("data_source", "cohort", "client_country_code", "year", "month").agg(
        F.count("download_latency_ms").alias("n_download"),
        F.count("upload_latency_ms").alias("n_upload"),
        F.percentile_approx("download_latency_ms", qs, accuracy).alias("_dl"),
        F.percentile_approx("upload_latency_ms", qs, accuracy).alias("_ul"))
    return out.select(
        "data_source", "cohort", "client_country_code", "year", "month", "n_download",
        "n_upload",
        F.col("_dl")[0].cast("int").alias("p50_download_latency_ms"),
        F.col("_dl")[1].cast("int").alias("p99_download_latency_ms"),
        F.col("_ul")[0].cast("int").alias("p50_upload_latency_ms"),
        F.col("_ul")[1].cast("int").alias("p99_upload_latency_ms"))


def against_preceding_days(daily: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Add baseline_latency_ms, baseline_days and latency_ratio to daily medians.

    daily: one row per keys and test_date with median_download_latency_ms. The
    baseline is the median over the `days` calendar days before test_date. Days
    without tests or without a latency do not count.
    """
    # A window partition holds one row per day, however many tests there are.
    before = Window.partitionBy(*keys).orderBy(F.unix_date("test_date")).rangeBetween(-days, -1)
    median, baseline = F.col("median_download_latency_ms"), F.col("baseline_latency_ms")
    return (daily.withColumn("baseline_latency_ms", F.percentile(median, F.lit(0.5)).over(before))
            .withColumn("baseline_days", F.count(median).over(before).cast("int"))
            .withColumn("latency_ratio", F.when(baseline != 0, median / baseline)))


def daily_latency_shift(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Each country's daily median latency against its preceding `days`
    calendar days, per source and cohort, to find outages and degraded days."""
    facts = backfilled_facts(Context(spark, root)).withColumns({
        "cohort": cohort_of(F.col("asn")), "test_date": utc_day(F.col("test_time"))})
    group = ["data_source", "cohort", "client_country_code"]
    keys = [*group, "test_date"]
    counts = value_counts(facts, keys, {"dl": "download_latency_ms"}).checkpoint()
    medians = pivot_measures(percentile_from_counts(counts, keys, 0.5), keys, "value_at_q",
                             {"dl": "median_download_latency_ms"})
    daily = null_safe_join(counts.groupBy(*keys).agg(F.sum("copies").alias("tests")), medians, keys)
    return against_preceding_days(daily, group, days).select(
        *keys, "tests", "median_download_latency_ms", "baseline_latency_ms", "baseline_days", "latency_ratio")


def paired_network_comparison(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Satellite tests against the terrestrial test of the same city and source
    nearest in time, at most `minutes` away, per source and country. Place and
    time of day thus don't distort the difference."""
    keys = ["data_source", "client_country_code", "client_city", "client_region"]
    tests = backfilled_facts(Context(spark, root)).dropna(
        subset=["client_city", "download_throughput_mbps", "download_latency_ms"]).select(
        *keys, "test_time", "uuid", "asn", F.col("download_latency_ms").alias("ms"),
        F.col("download_throughput_mbps").alias("mbps")).checkpoint()
    satellite = F.col("asn") == F.lit(STARLINK_ASN)
    paired = nearest_in_time(tests.where(satellite), tests.where(~satellite), keys, minutes).select(
        *keys[:2], (F.col("ms") - F.col("other.ms")).alias("ms"), (F.col("mbps") - F.col("other.mbps")).alias("mbps"))
    group = keys[:2]
    counts = value_counts(paired, group, {"ms": "ms", "mbps": "mbps"}).checkpoint()
    medians = pivot_measures(percentile_from_counts(counts, group, 0.5), group, "value_at_q", {
        "ms": "median_latency_difference_ms", "mbps": "median_download_difference_mbps"})
    copies, value = F.col("copies"), F.col("value")
    tallies = counts.where(F.col("measure") == F.lit("ms")).groupBy(*group).agg(
        F.sum("copies").alias("satellite_tests"),
        F.sum(F.when(value.isNotNull(), copies).otherwise(0)).alias("pairs"),
        F.sum(F.when(value < 0, copies).otherwise(0)).alias("lower"))
    return null_safe_join(tallies, medians, group).select(
        *group, "satellite_tests", "pairs", "median_latency_difference_ms", "median_download_difference_mbps",
        F.when(F.col("pairs") > 0, F.col("lower") / F.col("pairs")).alias("lower_latency_share"))
