"""Reports on where clients and servers are: distances, nearer servers, and
performance by local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.operators import geography, places
from pingframe.operators.common import cohort_of, lookup
from pingframe.operators.percentiles import percentile_from_counts, pivot_measures, value_counts
from pingframe.plans.context import Context
from pingframe.plans.ingest import backfilled_facts
from pingframe.plans.reports import null_safe_join

CLIENT = ["client_country_code", "client_city", "client_region"]
SERVER = ["server_country_code", "server_city"]


class Places:
    """The gazetteer's places under the names that stored tests use."""

    def __init__(self, ctx: Context):
        cities = places.dedup_cities(ctx.gazetteer_cities(), ctx.gazetteer_regions())
        points = geography.city_points(cities, ctx.gazetteer_cities()).checkpoint()
        self.clients = lookup(geography.lowest_id(points, ["country_code", "asciiname", "region"]).toDF(
            *CLIENT, "client_lat", "client_lon", "timezone"))
        self.servers = lookup(geography.lowest_id(points, ["country_code", "asciiname"]).toDF(
            *SERVER, "server_lat", "server_lon", "server_timezone"))


def located(facts: DataFrame, known: Places) -> DataFrame:
    """Facts with cohort, both places' coordinates, and distance_km, which is
    NULL unless both places are known and have valid coordinates."""
    rows = null_safe_join(facts.withColumn("cohort", cohort_of(F.col("asn"))), known.clients, CLIENT)
    rows = rows.join(known.servers.drop("server_timezone"), SERVER, "left")
    return rows.withColumn("distance_km", geography.distance_km(*[F.col(c) for c in (
        "client_lat", "client_lon", "server_lat", "server_lon")]))


def distance_latency(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per group: mean and median distance and median download latency of the
    located tests, and how many there are."""
    counts = value_counts(rows.where(F.col("distance_km").isNotNull()), group,
                          {"km": "distance_km", "ms": "download_latency_ms"}).checkpoint()
    medians = pivot_measures(percentile_from_counts(counts, group, 0.5), group, "value_at_q",
                             {"km": "median_distance_km", "ms": "median_download_latency_ms"})
    means = counts.where(F.col("measure") == F.lit("km")).groupBy(*group).agg(
        F.sum("copies").alias("located_tests"),
        (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias("mean_distance_km"))
    return null_safe_join(means, medians, group)


def server_distance_latency(spark: SparkSession, root: str) -> DataFrame:
    """How far the servers of each country's tests lie, and what latency they
    gave, per source and cohort. Tests count as located when the gazetteer
    knows both places."""
    ctx = Context(spark, root)
    group = ["data_source", "cohort", "client_country_code"]
    rows = located(backfilled_facts(ctx), Places(ctx)).select(
        *group, "server_country_code", "distance_km", "download_latency_ms").checkpoint()
    tests = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("server_country_code") != F.col("client_country_code")).alias("abroad_tests"))
    return null_safe_join(tests, distance_latency(rows, group), group).select(
        *group, "tests", "abroad_tests", F.coalesce("located_tests", F.lit(0)).cast("bigint").alias("located_tests"),
        "mean_distance_km", "median_distance_km", "median_download_latency_ms")


def local_hour_performance(spark: SparkSession, root: str) -> DataFrame:
    """Median speed and latency by the hour on the clients' own clocks, per
    country, source and cohort, to show evening congestion. The hour is NULL
    where the place or its time zone is unknown."""
    ctx = Context(spark, root)
    known_zones = list(spark._jvm.java.time.ZoneId.getAvailableZoneIds())
    zones = Places(ctx).clients.select(*CLIENT, F.when(F.col("timezone").isin(known_zones), F.col("timezone")).alias("timezone"))
    facts = null_safe_join(backfilled_facts(ctx).withColumn("cohort", cohort_of(F.col("asn"))), lookup(zones), CLIENT)
    keys = ["data_source", "cohort", "client_country_code", "local_hour"]
    measures = {"dl_mbps": "download_throughput_mbps", "ul_mbps": "upload_throughput_mbps",
                "dl_ms": "download_latency_ms", "ul_ms": "upload_latency_ms"}
    facts = facts.withColumn("local_hour", F.hour(F.from_utc_timestamp("test_time", F.col("timezone"))))
    counts = value_counts(facts, keys, measures).checkpoint()
    medians = pivot_measures(percentile_from_counts(counts, keys, 0.5), keys, "value_at_q", {
        "dl_mbps": "median_download_mbps", "ul_mbps": "median_upload_mbps",
        "dl_ms": "median_download_latency_ms", "ul_ms": "median_upload_latency_ms"})
    tests = counts.where(F.col("measure") == F.lit("dl_mbps")).groupBy(*keys).agg(F.sum("copies").alias("tests"))
    return null_safe_join(tests, medians, keys).select(
        *keys, "tests", "median_download_mbps", "median_upload_mbps", "median_download_latency_ms", "median_upload_latency_ms")


def nearest_server_detour(spark: SparkSession, root: str) -> DataFrame:
    """Per client city, the nearest city with a measured server, how many tests
    it served, and how far the tests travelled instead."""
    ctx = Context(spark, root)
    known = Places(ctx)
    facts = located(backfilled_facts(ctx), known).select(
        "data_source", "cohort", *CLIENT, *SERVER, "distance_km", "download_latency_ms", "client_lat", "client_lon", "server_lat",
        "server_lon").checkpoint()
    servers = (facts.where(F.col("server_lat").isNotNull()).select(
        "data_source", *SERVER, F.col("server_lat").alias("latitude"), F.col("server_lon").alias("longitude")).distinct())
    rows = facts.where(F.col("distance_km").isNotNull())
    clients = rows.select("data_source", *CLIENT, F.col("client_lat").alias("latitude"), F.col("client_lon").alias("longitude")).distinct()
    nearest = lookup(geography.nearest_place(clients, servers, "data_source", SERVER).drop("latitude", "longitude"))
    rows = null_safe_join(rows, nearest, ["data_source", *CLIENT])
    group = ["data_source", "cohort", *CLIENT]
    served = rows.groupBy(*group, "nearest_server_country_code", "nearest_server_city", "nearest_km").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if((F.col("server_country_code") == F.col("nearest_server_country_code"))
                   & (F.col("server_city") == F.col("nearest_server_city"))).alias("nearest_tests"))
    return null_safe_join(served, distance_latency(rows, group), group).select(
        *group, "nearest_server_country_code", "nearest_server_city", "nearest_km", "tests", "nearest_tests", "mean_distance_km",
        "median_download_latency_ms")
