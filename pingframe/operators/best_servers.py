"""Best servers per client city and month: every server that produced a test
at or under the city's 1st-percentile latency, per cohort.

All months and both cohorts are computed in one plan, keyed by
(cohort, year, month, client city, client country). The samples are reduced
once to (group, server, direction, value, copies); from that reduced table
the thresholds come out of a ranked pass over distinct values, and each
server's smallest positive latency per direction is compared with them, so
no skewed city is ever gathered as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingframe.constants import BEST_SERVER_PERCENTILE
from pingframe.functions import lower_median, month_index
from pingframe.operators.common import filled
from pingframe.operators.feeds import ndt_last_rtt
from pingframe.operators.percentiles import (
    percentile_from_counts, pivot_measures, value_counts)

GROUP = ["cohort", "year", "month", "client_city", "client_country_code"]
NDT_SERVER = ["server_city", "server_country_code"]
CF_SERVER = ["server_airport_code"]


def _in_months(year: Column, month: Column, months: list[tuple[int, int]]) -> Column:
    idx = month_index(year, month)
    return idx.isin([y * 12 + m - 1 for y, m in months])


def _month_bounds(months: list[tuple[int, int]]) -> tuple[dt.date, dt.date]:
    """The first day of the earliest month and the day after the latest one:
    literal bounds prune the scan, which functions of a day do not."""
    (y, m), (end_y, end_m) = min(months), max(months)
    return dt.date(y, m, 1), dt.date(end_y + end_m // 12, end_m % 12 + 1, 1)


def ndt_latency_samples(ndt: DataFrame, cohorts: DataFrame,
                        months: list[tuple[int, int]]) -> DataFrame:
    """First-feed rows feeding selection: month by landing day, client city and
    country given, throughput neither NULL nor 0; unrounded last RTTs (µs).

    `cohorts` holds (asn, cohort); a network in both cohorts yields a row in
    each.
    """
    throughput = F.col("a.MeanThroughputMbps")
    first, end = _month_bounds(months)
    rows = ndt.where(
        (F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(end))
        & _in_months(F.year("date"), F.month("date"), months)
        & filled(F.col("client.Geo.City")) & filled(F.col("client.Geo.CountryCode"))
        & throughput.isNotNull() & (throughput != F.lit(0.0)))
    joined = rows.join(cohorts.withColumnRenamed("asn", "_asn"),
                       F.col("client.Network.ASNumber") == F.col("_asn"), "inner")
    return joined.select(
        "cohort",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.col("client.Geo.City").alias("client_city"),
        F.col("client.Geo.CountryCode").alias("client_country_code"),
        F.col("server.Geo.City").alias("server_city"),
        F.col("server.Geo.CountryCode").alias("server_country_code"),
        ndt_last_rtt("download").alias("download_rtt_us"),
        ndt_last_rtt("upload").alias("upload_rtt_us"))


def cf_month_window(ts: Column) -> Column:
    """True when `ts` falls in its month up to the last day's 00:00 UTC: month
    ranges compare with the bare last day, leaving the rest of it out."""
    last = F.last_day(ts)
    return (F.to_date(ts) < last) | (ts == last.cast("timestamp"))


def cf_latency_samples(cf: DataFrame, cohorts: DataFrame,
                       months: list[tuple[int, int]]) -> DataFrame:
    """Second-feed rows feeding selection: month by measurement time (to the
    last day's 00:00), client city, country and PoP given; unrounded medians
    of the loaded latencies (ms). No quality filter."""
    ts = F.col("measurementTime")
    first, end = _month_bounds(months)
    rows = cf.where(
        (ts >= F.lit(first).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))
        & _in_months(F.year(ts), F.month(ts), months) & cf_month_window(ts)
        & filled(F.col("clientCity")) & filled(F.col("clientCountry"))
        & filled(F.col("serverPoP")))
    joined = rows.join(cohorts.withColumnRenamed("asn", "_asn"),
                       F.col("clientASN") == F.col("_asn"), "inner")
    return joined.select(
        "cohort", F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.col("clientCity").alias("client_city"),
        F.col("clientCountry").alias("client_country_code"),
        F.col("serverPoP").alias("server_airport_code"),
        lower_median(F.col("loadedLatencyMs.download")).alias("download_latency_ms"),
        lower_median(F.col("loadedLatencyMs.upload")).alias("upload_latency_ms"))


def _reduced(samples: DataFrame, server: list[str], measures: dict[str, str]) -> DataFrame:
    """(group, server, direction, value, copies), computed once and checkpointed
    to the shared folder: every later branch (ranks, thresholds, smallest
    latencies) reads it, so the feed is scanned and shuffled once."""
    return value_counts(samples, [*GROUP, *server], measures).checkpoint(eager=True)


def thresholds_from_reduced(reduced: DataFrame, server: list[str], q: float,
                            names: dict[str, str], width: float) -> DataFrame:
    per_value = reduced.groupBy(*GROUP, "measure", "value").agg(
        F.sum("copies").alias("copies"))
    widths = {m: width for m in names}
    return pivot_measures(percentile_from_counts(per_value, GROUP, q, widths), GROUP,
                          "value_at_q", names)


def latency_thresholds(samples: DataFrame, server: list[str], measures: dict[str, str],
                       names: dict[str, str], q: float = BEST_SERVER_PERCENTILE,
                       width: float = 1.0) -> DataFrame:
    """Continuous percentile q of each direction per group."""
    return thresholds_from_reduced(_reduced(samples, server, measures), server, q, names,
                                   width)


def best_servers(samples: DataFrame, server: list[str], measures: dict[str, str],
                 q: float = BEST_SERVER_PERCENTILE, width: float = 1.0) -> DataFrame:
    """Distinct (group, server) with a test whose latency is > 0 and at or
    under the group's percentile in at least one direction.

    Thresholds and each server's smallest positive latency both read the same
    checkpointed reduced aggregate.
    """
    reduced = _reduced(samples, server, measures)
    names = {m: f"_t_{m}" for m in measures}
    thresholds = thresholds_from_reduced(reduced, server, q, names, width)
    server_known = F.lit(True)
    for c in server:
        server_known = server_known & F.col(c).isNotNull()
    smallest = reduced.groupBy(*GROUP, *server, "measure").agg(
        F.min(F.when(F.col("value") > 0, F.col("value"))).alias("_min"),
        F.max(server_known).alias("_known"))
    smallest = smallest.groupBy(*GROUP, *server).agg(
        *[F.min(F.when(F.col("measure") == F.lit(m), F.col("_min"))).alias(f"_s_{m}")
          for m in measures],
        F.max("_known").alias("_known"))
    joined = smallest.join(thresholds, GROUP, "inner")
    qualifies = F.lit(False)
    for m in measures:
        qualifies = qualifies | F.coalesce(F.col(f"_s_{m}") <= F.col(f"_t_{m}"), F.lit(False))
    return joined.where(qualifies & F.col("_known")).select(*GROUP, *server)


NDT_MEASURES = {"download": "download_rtt_us", "upload": "upload_rtt_us"}
CF_MEASURES = {"download": "download_latency_ms", "upload": "upload_latency_ms"}
# Rank buckets: 1 ms of round-trip time (1,000 distinct µs values at most),
# and 1 ms of loaded latency.
NDT_BUCKET_US = 1000.0
CF_BUCKET_MS = 1.0


def ndt_thresholds(samples: DataFrame, q: float = BEST_SERVER_PERCENTILE) -> DataFrame:
    present = samples.where(F.col("download_rtt_us").isNotNull()
                            | F.col("upload_rtt_us").isNotNull())
    return latency_thresholds(present, NDT_SERVER, NDT_MEASURES,
                              {"download": "download_threshold_us",
                               "upload": "upload_threshold_us"}, q, NDT_BUCKET_US)


def cf_thresholds(samples: DataFrame, q: float = BEST_SERVER_PERCENTILE) -> DataFrame:
    return latency_thresholds(samples, CF_SERVER, CF_MEASURES,
                              {"download": "download_threshold_ms",
                               "upload": "upload_threshold_ms"}, q, CF_BUCKET_MS)


def ndt_best_servers(samples: DataFrame, q: float = BEST_SERVER_PERCENTILE) -> DataFrame:
    present = samples.where(F.col("download_rtt_us").isNotNull()
                            | F.col("upload_rtt_us").isNotNull())
    return best_servers(present, NDT_SERVER, NDT_MEASURES, q, NDT_BUCKET_US)


def cf_best_servers(samples: DataFrame, q: float = BEST_SERVER_PERCENTILE) -> DataFrame:
    return best_servers(samples, CF_SERVER, CF_MEASURES, q, CF_BUCKET_MS)


def server_churn(best: DataFrame, server: list[str], first_month: tuple[int, int],
                 last_month: tuple[int, int]) -> DataFrame:
    """Per group and month from the month after `first_month`: servers kept from
    the previous month, added, and dropped.

    Each month's set is compared with the previous month's by stacking the
    sets with the previous one shifted forward a month, then counting per
    server where it occurs; no join of the two sets is needed.
    """
    place = ["cohort", "client_country_code", "client_city"]
    idx = month_index(F.col("year"), F.col("month"))
    lo = first_month[0] * 12 + first_month[1] - 1
    hi = last_month[0] * 12 + last_month[1] - 1
    current = best.select(*place, *server, idx.alias("_idx"), F.lit(1).alias("_now"),
                          F.lit(0).alias("_before"))
    shifted = best.select(*place, *server, (idx + 1).alias("_idx"), F.lit(0).alias("_now"),
                          F.lit(1).alias("_before"))
    both = current.unionByName(shifted).where((F.col("_idx") > lo) & (F.col("_idx") <= hi))
    per_server = both.groupBy(*place, "_idx", *server).agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    counts = per_server.groupBy(*place, "_idx").agg(
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 1)).alias("kept"),
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 0)).alias("added"),
        F.count_if((F.col("_now") == 0) & (F.col("_before") == 1)).alias("dropped"))
    return counts.select(
        *place,
        F.floor(F.col("_idx") / 12).cast("int").alias("year"),
        (F.col("_idx") % 12 + 1).cast("int").alias("month"),
        "kept", "added", "dropped")
