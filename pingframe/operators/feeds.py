"""Quality filters and flattening of the two nested feeds.

Every expression here is a native Column, so filtering and flattening stay in
one whole-stage-codegen span right above the Parquet scan, and only the leaf
fields they name are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingframe.constants import CF_SOURCE, NDT_SOURCE
from pingframe.functions import (
    blank_to_null, last_element, latency_from_micros, lower_median, micros_to_millis,
    round_half_up, round_to_int)
from pingframe.schemas import CF_FLAT_COLUMNS, FEED_FLAT_COLUMNS, NDT_FLAT_COLUMNS

DIRECTIONS = ("download", "upload")
_NDT_DIRECTION = {"download": "Download", "upload": "Upload"}


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


# ---------------------------------------------------------------- first feed

def ndt_last(direction: str) -> Column:
    """The last round-trip sample of one direction (a struct), or NULL."""
    return last_element(F.col(f"raw.{_NDT_DIRECTION[direction]}.ServerMeasurements"))


def ndt_last_rtt(direction: str) -> Column:
    return ndt_last(direction)["TCPInfo"]["RTT"]


def ndt_last_rttvar(direction: str) -> Column:
    return ndt_last(direction)["TCPInfo"]["RTTVar"]


def ndt_last_samples(ndt: DataFrame) -> DataFrame:
    """RTT and RTTVar (µs) of the last sample of each direction, per row."""
    return ndt.select(
        "date", F.col("a.UUID").alias("uuid"),
        ndt_last_rtt("download").alias("download_rtt_us"),
        ndt_last_rttvar("download").alias("download_rttvar_us"),
        ndt_last_rtt("upload").alias("upload_rtt_us"),
        ndt_last_rttvar("upload").alias("upload_rttvar_us"))


def ndt_passes_quality() -> Column:
    """Client country given, throughput neither NULL nor 0 (NaN passes), and a
    last-sample RTT above 0 in at least one direction."""
    throughput = F.col("a.MeanThroughputMbps")
    return (_filled(F.col("client.Geo.CountryCode"))
            & throughput.isNotNull() & (throughput != F.lit(0.0))
            & (F.coalesce(ndt_last_rtt("download") > 0, F.lit(False))
               | F.coalesce(ndt_last_rtt("upload") > 0, F.lit(False))))


def ndt_quality_filter(ndt: DataFrame) -> DataFrame:
    return ndt.where(ndt_passes_quality())


def ndt_flatten(ndt: DataFrame) -> DataFrame:
    """One typed row per test: units converted, NaN to NULL, texts untouched.

    A direction's throughput is the test's single figure, assigned when that
    direction's last RTT is not NULL (even 0). Decimal metrics keep a wide
    type here; the constraint check narrows them to the stored type.
    """
    throughput = round_half_up(F.col("a.MeanThroughputMbps"))

    def direction(d: str) -> list[Column]:
        rtt = ndt_last_rtt(d)
        return [
            F.when(rtt.isNotNull(), throughput).alias(f"{d}_throughput_mbps"),
            latency_from_micros(rtt).alias(f"{d}_latency_ms"),
            micros_to_millis(ndt_last_rttvar(d)).alias(f"{d}_jitter_ms")]

    return ndt.select(
        F.col("a.UUID").alias("uuid"),
        F.col("a.TestTime").alias("test_time"),
        F.col("client.Geo.City").alias("client_city"),
        F.col("client.Geo.Region").alias("client_region"),
        F.col("client.Geo.CountryCode").alias("client_country_code"),
        F.col("server.Geo.City").alias("server_city"),
        F.col("server.Geo.CountryCode").alias("server_country_code"),
        F.col("client.Network.ASNumber").try_cast("int").alias("asn"),
        round_half_up(F.col("a.LossRate")).alias("packet_loss_rate"),
        *direction("download"), *direction("upload"),
        F.col("date"))


def ndt_normalize(ndt: DataFrame) -> DataFrame:
    """Passing first-feed tests, flattened."""
    return ndt_flatten(ndt_quality_filter(ndt)).select(*NDT_FLAT_COLUMNS)


# --------------------------------------------------------------- second feed

def cf_median(path: str) -> Column:
    return lower_median(F.col(path))


def cf_medians(cf: DataFrame) -> DataFrame:
    """Lower-middle medians of the four sample arrays, per row, unrounded."""
    return cf.select(
        "date", F.col("measurementUUID").alias("uuid"),
        cf_median("download.bps").alias("download_bps_median"),
        cf_median("upload.bps").alias("upload_bps_median"),
        cf_median("loadedLatencyMs.download").alias("download_latency_median"),
        cf_median("loadedLatencyMs.upload").alias("upload_latency_median"))


def cf_passes_quality() -> Column:
    """Client country given; in both directions a non-empty throughput array
    and a median loaded latency above 0."""
    def has_samples(path: str) -> Column:
        arr = F.col(path)
        return arr.isNotNull() & (F.size(arr) > 0)

    return (_filled(F.col("clientCountry"))
            & has_samples("download.bps") & has_samples("upload.bps")
            & F.coalesce(cf_median("loadedLatencyMs.download") > 0, F.lit(False))
            & F.coalesce(cf_median("loadedLatencyMs.upload") > 0, F.lit(False)))


def cf_quality_filter(cf: DataFrame) -> DataFrame:
    return cf.where(cf_passes_quality())


def cf_flatten(cf: DataFrame) -> DataFrame:
    """One typed row per test from medians of the sample arrays."""
    def direction(d: str) -> list[Column]:
        return [
            round_half_up(cf_median(f"{d}.bps") / F.lit(1e6)).alias(f"{d}_throughput_mbps"),
            round_to_int(cf_median(f"loadedLatencyMs.{d}")).alias(f"{d}_latency_ms"),
            round_half_up(F.col(f"loadedJitterMs.{d}")).alias(f"{d}_jitter_ms")]

    return cf.select(
        F.col("measurementUUID").alias("uuid"),
        F.col("measurementTime").alias("test_time"),
        F.col("clientCity").alias("client_city"),
        F.col("clientRegion").alias("client_region"),
        F.col("clientCountry").alias("client_country_code"),
        F.col("serverPoP").alias("server_airport_code"),
        F.col("clientASN").try_cast("int").alias("asn"),
        round_half_up(F.col("packetLoss.lossRatio")).alias("packet_loss_rate"),
        *direction("download"), *direction("upload"),
        F.col("date"))


def cf_normalize(cf: DataFrame) -> DataFrame:
    """Passing second-feed tests, flattened."""
    return cf_flatten(cf_quality_filter(cf)).select(*CF_FLAT_COLUMNS)


# -------------------------------------------------------------- both feeds

def stack_feeds(ndt_flat: DataFrame, cf_flat: DataFrame) -> DataFrame:
    """Both flattened feeds in one shape, labelled by feed; the columns only
    one feed has are NULL for the other."""
    ndt = ndt_flat.withColumn("feed", F.lit(NDT_SOURCE)).withColumn(
        "server_airport_code", F.lit(None).cast("string"))
    cf = (cf_flat.withColumn("feed", F.lit(CF_SOURCE))
          .withColumn("server_city", F.lit(None).cast("string"))
          .withColumn("server_country_code", F.lit(None).cast("string")))
    return ndt.select(*FEED_FLAT_COLUMNS).unionByName(cf.select(*FEED_FLAT_COLUMNS))


def blank_feeds_to_null(ndt_flat: DataFrame, cf_flat: DataFrame) -> DataFrame:
    return blank_to_null(stack_feeds(ndt_flat, cf_flat))

