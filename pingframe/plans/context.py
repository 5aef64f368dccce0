"""Lookups derived from the landed tables, built once per plan.

The network lists, city table, alias indexes, airport table and best-server
maps are small compared with the feeds. Each is built lazily on first use,
persisted, size-checked and broadcast when proven small (see
`operators.common.lookup`), so one plan that uses a lookup several times
computes it once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.operators import networks, places, validation
from pingframe.operators.common import lookup
from pingframe.sources import warehouse as wh
from pingframe.sources.landed import Landed


class Context:
    """Landed tables plus the lookups the jobs derive from them.

    With a warehouse, the lookups and maps stored in it are used as they are,
    and only those it lacks are derived.
    """

    def __init__(self, spark: SparkSession, root: str, store: wh.Warehouse | None = None):
        self.spark = spark
        self.landed = Landed(spark, root)
        self.store = store

    def _stored(self, name: str) -> DataFrame | None:
        return self.store.read(name) if self.store is not None and self.store.exists(name) else None

    # --------------------------------------------------------------- feeds
    def ndt(self) -> DataFrame:
        return self.landed.ndt_raw()

    def cf(self) -> DataFrame:
        return self.landed.cf_raw()

    def feed_span(self) -> tuple[dt.date, dt.date]:
        """Earliest and latest landing day in either feed (two scalars)."""
        a = self.ndt().agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        b = self.cf().agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        row = a.unionByName(b).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
        return row["lo"], row["hi"]

    # ------------------------------------------------------------ networks
    @cached_property
    def asn_flat(self) -> DataFrame:
        return networks.flatten_asn_pages(self.landed.table("asn_pages"))

    @cached_property
    def asn_split(self) -> tuple[DataFrame, DataFrame]:
        return networks.conform_asn_table(self.asn_flat)

    @cached_property
    def asn_table(self) -> DataFrame:
        return lookup(self._stored(wh.ASNS) or self.asn_split[0])

    def starlink_countries(self, first=None, last=None, include_last_day=False) -> DataFrame:
        if first is None or last is None:
            lo, hi = self.feed_span()
            first = first or lo
            last = last or hi
        return networks.starlink_countries(self.ndt(), self.cf(), first, last, include_last_day)

    @cached_property
    def country_split(self) -> tuple[DataFrame, DataFrame]:
        return networks.conform_countries(self.starlink_countries())

    @cached_property
    def countries(self) -> DataFrame:
        return lookup(self._stored(wh.COUNTRIES) or self.country_split[0])

    @cached_property
    def top_asns(self) -> DataFrame:
        return lookup(networks.top_asns(self.asn_table, self.countries))

    @cached_property
    def ingest_asns(self) -> DataFrame:
        return lookup(networks.ingest_asns(self.top_asns))

    @cached_property
    def cohort_asns(self) -> DataFrame:
        return lookup(networks.cohort_asns(self.top_asns))

    def asns_for(self, starlink_only: bool) -> DataFrame:
        if starlink_only:
            return self.spark.range(1).select(F.lit(networks.STARLINK_ASN).cast("bigint")
                                              .alias("asn"))
        return self.ingest_asns

    # -------------------------------------------------------------- places
    def gazetteer_cities(self) -> DataFrame:
        return self.landed.table("gazetteer_cities")

    def gazetteer_regions(self) -> DataFrame:
        return self.landed.table("gazetteer_regions")

    @cached_property
    def city_split(self) -> tuple[DataFrame, DataFrame]:
        return places.build_cities(self.gazetteer_cities(), self.gazetteer_regions())

    @cached_property
    def city_table(self) -> DataFrame:
        return lookup(self._stored(wh.CITIES) or self.city_split[0])

    @cached_property
    def client_index(self) -> DataFrame:
        return lookup(places.alias_index(self.city_table, places.ALIAS_COLUMNS))

    @cached_property
    def server_index(self) -> DataFrame:
        return lookup(places.alias_index(self.city_table, places.SERVER_ALIAS_COLUMNS))

    def clean_airports(self) -> DataFrame:
        return places.clean_airports(self.landed.table("airport_codes"))

    @cached_property
    def airports_standardized(self) -> DataFrame:
        return places.standardize_place(self.clean_airports(), self.client_index,
                                        "airport_city", "country_code")

    @cached_property
    def airport_split(self) -> tuple[DataFrame, DataFrame]:
        return places.conform_airports(self.airports_standardized)

    @cached_property
    def airport_table(self) -> DataFrame:
        return lookup(self._stored(wh.AIRPORTS) or self.airport_split[0])

    # ---------------------------------------------------------------- maps
    @cached_property
    def ndt_map_split(self) -> tuple[DataFrame, DataFrame]:
        return validation.clean_ndt_server_map(self.landed.table("ndt_server_snapshot"))

    @cached_property
    def ndt_map(self) -> DataFrame:
        return self._stored(wh.NDT_MAP) or self.ndt_map_split[0]

    @cached_property
    def cf_map(self) -> DataFrame:
        return (self._stored(wh.CF_MAP)
                or validation.clean_cf_server_map(self.landed.table("cf_server_snapshot")))

    @cached_property
    def ndt_sets(self) -> tuple[DataFrame, ...]:
        return validation.server_sets(self.ndt_map, ["server_city", "server_country_code"])

    @cached_property
    def cf_sets(self) -> tuple[DataFrame, ...]:
        return validation.server_sets(self.cf_map, ["server_airport_code"])
