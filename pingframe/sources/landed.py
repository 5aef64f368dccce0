"""Access to a folder of landed tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingframe.session import ensure_utc
from pingframe.sources.feeds import read_cf, read_ndt


class Landed:
    """Tables landed under one folder as `<folder>/<name>.parquet`.

    The two raw feeds are read against their declared schemas; the other
    tables carry their own.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def ndt_raw(self) -> DataFrame:
        return read_ndt(self.spark, self.path("ndt_raw"))

    def cf_raw(self) -> DataFrame:
        return read_cf(self.spark, self.path("cf_raw"))
