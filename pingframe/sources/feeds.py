"""Readers of the two nested measurement feeds against their declared schemas.

The feeds are read with the declared nested schema, so extra fields in the
files are ignored and missing ones read as NULL. Day filters are written on
`date`, the landing-day column the feeds are partitioned by, so they prune
partitions and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.schemas import CF_RAW, NDT_RAW


def read_ndt(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The first feed, read against its declared nested schema."""
    return spark.read.schema(NDT_RAW).format(fmt).load(path)


def read_cf(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The second feed, read against its declared nested schema."""
    return spark.read.schema(CF_RAW).format(fmt).load(path)


def between_days(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Rows whose landing `date` lies in [first, last]; open ends are unbounded."""
    if first is not None and last is not None and first > last:
        raise ValueError(f"range start {first} is after its end {last}")
    if first is not None:
        df = df.where(F.col("date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("date") <= F.lit(last))
    return df


def between_times(df: DataFrame, ts: str, first: dt.date | None, last: dt.date | None,
                  include_last_day: bool = False) -> DataFrame:
    """Rows with first 00:00 UTC <= ts <= last 00:00 UTC.

    The second feed's ranges compare the measurement time with the bare end
    day, which leaves the rest of that day out; `include_last_day` takes the
    whole day instead.
    """
    if first is not None and last is not None and first > last:
        raise ValueError(f"range start {first} is after its end {last}")
    col = F.col(ts)
    if first is not None:
        df = df.where(col >= F.lit(first).cast("timestamp"))
    if last is not None:
        if include_last_day:
            df = df.where(col < F.date_add(F.lit(last), 1).cast("timestamp"))
        else:
            df = df.where(col <= F.lit(last).cast("timestamp"))
    return df


def scan_ndt(ndt: DataFrame, first: dt.date | None = None,
             last: dt.date | None = None) -> DataFrame:
    """Leaf columns of the first feed for one day or an inclusive day range."""
    def samples(direction: str):
        arr = F.col(f"raw.{direction}.ServerMeasurements")
        return F.when(arr.isNotNull(), F.size(arr))

    return between_days(ndt, first, last).select(
        "date",
        F.col("a.UUID").alias("uuid"),
        F.col("a.TestTime").alias("test_time"),
        F.col("a.MeanThroughputMbps").alias("mean_throughput_mbps"),
        F.col("a.LossRate").alias("loss_rate"),
        F.col("client.Geo.City").alias("client_city"),
        F.col("client.Geo.Region").alias("client_region"),
        F.col("client.Geo.CountryCode").alias("client_country_code"),
        F.col("client.Network.ASNumber").alias("asn"),
        F.col("server.Geo.City").alias("server_city"),
        F.col("server.Geo.CountryCode").alias("server_country_code"),
        samples("Download").alias("download_samples"),
        samples("Upload").alias("upload_samples"))


def scan_cf(cf: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
            by: str = "date") -> DataFrame:
    """Leaf columns of the second feed by landing day or by measurement time."""
    if by == "date":
        rows = between_days(cf, first, last)
    elif by == "time":
        rows = between_times(cf, "measurementTime", first, last)
    else:
        raise ValueError(f"unknown range kind {by!r}; use 'date' or 'time'")

    def count(c: str):
        arr = F.col(c)
        return F.when(arr.isNotNull(), F.size(arr))

    return rows.select(
        "date",
        F.col("measurementUUID").alias("uuid"),
        F.col("measurementTime").alias("test_time"),
        F.col("clientCity").alias("client_city"),
        F.col("clientRegion").alias("client_region"),
        F.col("clientCountry").alias("client_country_code"),
        F.col("clientASN").alias("asn"),
        F.col("serverPoP").alias("server_airport_code"),
        F.col("packetLoss.lossRatio").alias("loss_ratio"),
        count("download.bps").alias("download_bps_count"),
        count("upload.bps").alias("upload_bps_count"))
