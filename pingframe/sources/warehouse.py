"""Stored tables kept as Parquet folders under one warehouse root.

The fact table and the ledger are append-only; the fact table is partitioned
by the UTC day of its test time and sorted within files by country, network
and time so that Parquet statistics skip row groups for country or network
filters. Lookups and maps are replaced whole: each replacement is written as a
new version folder, and only once it is complete is a row naming it appended
to a small pointer table, so readers never see a partial table and nothing
is deleted. Exports are versioned the same way. A landed fact table can be the first part of
the stored one; it is read in place. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from pingframe import schemas
from pingframe.session import ensure_utc

FACTS = "unified_telemetry"
LEDGER = "processed_dates"
CITIES = "cities"
AIRPORTS = "airport_country"
ASNS = "as_statistics"
COUNTRIES = "countries"
NDT_MAP = "ndt_server_map"
CF_MAP = "cf_server_map"

_MAP_NDT = StructType([StructField(c, IntegerType() if c in ("month", "year") else StringType(),
                                    True) for c in schemas.NDT_MAP_COLUMNS])
_MAP_CF = StructType([StructField(c, IntegerType() if c in ("month", "year") else StringType(),
                                   True) for c in schemas.CF_MAP_COLUMNS])

SCHEMAS = {
    FACTS: StructType([*schemas.FACTS.fields, StructField("test_date", DateType(), True)]),
    LEDGER: schemas.LEDGER,
    CITIES: schemas.CITIES,
    AIRPORTS: schemas.AIRPORTS,
    ASNS: schemas.AS_STATISTICS,
    COUNTRIES: schemas.COUNTRIES,
    NDT_MAP: _MAP_NDT,
    CF_MAP: _MAP_CF,
}

# Tables replaced whole, through versions.
VERSIONED = {CITIES, AIRPORTS, ASNS, COUNTRIES, NDT_MAP, CF_MAP}

# Creation order of the lookups: cities before airports, whose cities are
# standardized against them.
TABLE_ORDER = [CITIES, AIRPORTS, ASNS, COUNTRIES, NDT_MAP, CF_MAP, FACTS, LEDGER]


class Warehouse:
    """Paths and read/write rules of the stored tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ versions
    def _pointers(self, kind: str) -> str:
        return f"{self.root}/{kind}/_current"

    def _current(self, kind: str, name: str) -> str | None:
        """The newest committed version of `name`, or None."""
        try:
            rows = (self.spark.read.schema("name string, version string, committed_ns bigint")
                    .parquet(self._pointers(kind))
                    .where(F.col("name") == F.lit(name))
                    .orderBy(F.col("committed_ns").desc()).limit(1).collect())
        except AnalysisException:
            return None
        return rows[0]["version"] if rows else None

    def _commit(self, kind: str, name: str, version: str) -> None:
        self.spark.createDataFrame([(name, version, time.time_ns())],
                                   "name string, version string, committed_ns bigint"
                                   ).coalesce(1).write.mode("append").parquet(
            self._pointers(kind))

    @staticmethod
    def _new_version() -> str:
        return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    # -------------------------------------------------------------- tables
    def path(self, name: str) -> str:
        """Folder holding a table's current content."""
        if name in VERSIONED:
            version = self._current("tables", name)
            if version is None:
                raise FileNotFoundError(f"table {name} does not exist in {self.root}")
            return f"{self.root}/tables/{name}/version={version}"
        generation = self._current("generations", name)
        return f"{self.root}/tables/{name}-{generation}" if generation else f"{self.root}/tables/{name}"

    def rejects_path(self, name: str) -> str:
        return f"{self.root}/rejects/{name}"

    def audit_path(self, name: str) -> str:
        return f"{self.root}/audits/{name}"

    def exists(self, name: str) -> bool:
        if name in VERSIONED:
            return self._current("tables", name) is not None
        return self._holds_files(self.path(name)) or (
            name == FACTS and self._current("landed", FACTS) is not None)

    def _holds_files(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        if name == FACTS:
            return self._read_facts()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _read_facts(self) -> DataFrame:
        """The landed part, if any, and the appended rows."""
        landed, appended = self._current("landed", FACTS), self.path(FACTS)
        parts = [self.spark.read.schema(SCHEMAS[FACTS]).parquet(p).select(*schemas.FACT_COLUMNS)
                 for p in (landed, appended) if p and self._holds_files(p)]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schemas.FACTS)

    def adopt_facts(self, path: str) -> None:
        """Make the fact table landed at `path` the first part of the stored one."""
        self._commit("landed", FACTS, path)

    def empty(self, name: str) -> None:
        """Start an append-only table anew; its earlier files stay unread."""
        self._commit("generations", name, self._new_version())
        if name == FACTS:
            self._commit("landed", FACTS, "")
        else:
            self.spark.createDataFrame([], SCHEMAS[name]).write.parquet(self.path(name))

    def row_count(self, name: str) -> DataFrame:
        """(table_name, row_count) of one table, 0 when it does not exist."""
        if not self.exists(name):
            return self.spark.range(1).select(F.lit(name).alias("table_name"),
                                              F.lit(0).cast("bigint").alias("row_count"))
        return self.read(name).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a lookup's whole content by `df`.

        The new version is written completely before it becomes current; the
        old version stays readable until then, so `df` may read it.
        """
        if name not in VERSIONED:
            raise ValueError(f"table {name} is append-only")
        version = self._new_version()
        df.select(*[f.name for f in SCHEMAS[name].fields]).write.mode("errorifexists").parquet(
            f"{self.root}/tables/{name}/version={version}")
        self._commit("tables", name, version)

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new lookup; an existing one is an error."""
        if self.exists(name):
            raise FileExistsError(f"table {name} already exists in {self.root}")
        self.replace(name, df)

    # ------------------------------------------------------- keyed appends
    def append_once(self, name: str, key: str, df: DataFrame) -> None:
        """Append df under a key; a key that is already stored adds nothing.

        Rows count only once the key is committed, so a job that stops half-way
        can simply be repeated.
        """
        if self._current(f"appended/{name}", key) is not None:
            return
        version = self._new_version()
        df.withColumn("_version", F.lit(version)).write.mode("append").parquet(f"{self.root}/appended/{name}/rows")
        self._commit(f"appended/{name}", key, version)

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        """All rows committed under any key."""
        try:
            keys = self.spark.read.schema("version string").parquet(self._pointers(f"appended/{name}"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("_version", StringType())])).parquet(
            f"{self.root}/appended/{name}/rows")
        return rows.join(keys.withColumnRenamed("version", "_version"), "_version", "left_semi").drop("_version")

    # ------------------------------------------------------------- exports
    def new_export(self, name: str) -> tuple[str, str]:
        """(version, fresh folder) for a replacing export; commit it after."""
        version = self._new_version()
        return version, f"{self.root}/exports/{name}/version={version}"

    def commit_export(self, name: str, version: str) -> None:
        self._commit("exports", name, version)

    def export_path(self, name: str) -> str:
        """Folder of the current export of `name`."""
        version = self._current("exports", name)
        if version is None:
            raise FileNotFoundError(f"export {name} does not exist in {self.root}")
        return f"{self.root}/exports/{name}/version={version}"

    def export_csv(self, name: str, df: DataFrame, mode: str = "replace") -> str:
        """Export `df` as headed CSV: 'replace' writes a new version,
        'append' adds part files to the current one. Returns its folder."""
        from pingframe.sources.export import write_csv

        if mode == "append" and self._current("exports", name) is not None:
            path = self.export_path(name)
            write_csv(df, path, "append")
            return path
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown export mode {mode!r}; use 'replace' or 'append'")
        version, path = self.new_export(name)
        write_csv(df, path, "new")
        self.commit_export(name, version)
        return path

    def append_facts(self, facts: DataFrame) -> None:
        """Append fact rows, partitioned by UTC test day."""
        rows = facts.select(*schemas.FACT_COLUMNS).withColumn(
            "test_date", F.to_date("test_time"))
        # Range partitioning on (day, country, network, time) balances the write
        # tasks even when one day, country or network holds most rows, and
        # leaves each file sorted for row-group skipping.
        (rows.repartitionByRange("test_date", "client_country_code", "asn", "test_time")
         .sortWithinPartitions("test_date", "client_country_code", "asn", "test_time")
         .write.mode("append").partitionBy("test_date").parquet(self.path(FACTS)))

    def append_ledger(self, days: DataFrame) -> None:
        days.select("processed_date").write.mode("append").parquet(self.path(LEDGER))

    def add_rejects(self, name: str, rejected: DataFrame, day: str | None = None, first: dt.date | None = None,
                    last: dt.date | None = None) -> None:
        """Append rejected rows, but for those that an earlier run has stored.
        With a `day` column, they are what landed from `first` to `last`."""
        if self._holds_files(self.rejects_path(name)):
            stored = self.read_rejects(name)
            if day is not None:
                stored = stored.where(F.col(day).between(F.lit(first), F.lit(last)))
            rejected = rejected.exceptAll(stored.select(*rejected.columns))
        rejected.write.mode("append").parquet(self.rejects_path(name))

    def read_rejects(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.rejects_path(name))
