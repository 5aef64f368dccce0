"""Best-server maps: samples, thresholds, selection, stored maps and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.constants import CF_SOURCE, NDT_SOURCE, STARLINK, TERRESTRIAL
from pingframe.functions import month_index
from pingframe.operators import best_servers as bs
from pingframe.plans.args import month_range
from pingframe.plans.context import Context
from pingframe.plans.store import open_warehouse
from pingframe.sources import warehouse as wh

DEFAULT_FIRST_MONTH = "2024-01"
DEFAULT_LAST_MONTH = "2024-03"

NDT_MAP_OUT = ["cohort", "client_city", "client_country_code", "server_city",
               "server_country_code", "month", "year"]
CF_MAP_OUT = ["cohort", "client_city", "client_country_code", "server_airport_code",
              "month", "year"]


def _months(first, last):
    return month_range(first, last)


def ndt_samples(ctx: Context, months) -> DataFrame:
    return bs.ndt_latency_samples(ctx.ndt(), ctx.cohort_asns, months)


def cf_samples(ctx: Context, months) -> DataFrame:
    return bs.cf_latency_samples(ctx.cf(), ctx.cohort_asns, months)


def ndt_latency_samples(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                        last=DEFAULT_LAST_MONTH) -> DataFrame:
    return ndt_samples(Context(spark, root), _months(first, last))


def cf_latency_samples(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                       last=DEFAULT_LAST_MONTH) -> DataFrame:
    return cf_samples(Context(spark, root), _months(first, last))


def ndt_latency_thresholds(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                           last=DEFAULT_LAST_MONTH) -> DataFrame:
    return bs.ndt_thresholds(ndt_samples(Context(spark, root), _months(first, last)))


def cf_latency_thresholds(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                          last=DEFAULT_LAST_MONTH) -> DataFrame:
    return bs.cf_thresholds(cf_samples(Context(spark, root), _months(first, last)))


def ndt_best(ctx: Context, months) -> DataFrame:
    return bs.ndt_best_servers(ndt_samples(ctx, months))


def cf_best(ctx: Context, months) -> DataFrame:
    return bs.cf_best_servers(cf_samples(ctx, months))


def ndt_best_servers(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                     last=DEFAULT_LAST_MONTH) -> DataFrame:
    return ndt_best(Context(spark, root), _months(first, last))


def cf_best_servers(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                    last=DEFAULT_LAST_MONTH) -> DataFrame:
    return cf_best(Context(spark, root), _months(first, last))


def clean_ndt_server_map(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).ndt_map.select(*NDT_MAP_OUT)


def clean_cf_server_map(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).cf_map.select(*CF_MAP_OUT)


def seed_maps(ctx: Context, store: wh.Warehouse) -> None:
    """Store the landed snapshots as the starting maps, when none are stored."""
    if not store.exists(wh.NDT_MAP):
        store.create(wh.NDT_MAP, ctx.ndt_map)
    if not store.exists(wh.CF_MAP):
        store.create(wh.CF_MAP, ctx.cf_map)


def replace_months(store: wh.Warehouse, name: str, fresh: DataFrame,
                   months: list[tuple[int, int]]) -> None:
    """Replace every (cohort, month) of `months` in a stored map by `fresh`,
    even when `fresh` has no rows for it; other months are untouched."""
    wanted = [y * 12 + m - 1 for y, m in months]
    kept = store.read(name).where(~month_index(F.col("year"), F.col("month")).isin(wanted))
    store.replace(name, kept.unionByName(fresh.select(*kept.columns)))


def export_maps(store: wh.Warehouse) -> None:
    """Four headed CSVs: each feed's map for each cohort."""
    for name, label in ((wh.NDT_MAP, "ndt7"), (wh.CF_MAP, "cf")):
        table = store.read(name)
        for cohort in (TERRESTRIAL, STARLINK):
            store.export_csv(f"{label}_{cohort}_servers",
                             table.where(F.col("cohort") == F.lit(cohort)).drop("cohort"))


def refresh_maps(ctx: Context, store: wh.Warehouse, months: list[tuple[int, int]]) -> None:
    seed_maps(ctx, store)
    replace_months(store, wh.NDT_MAP, ndt_best(ctx, months), months)
    replace_months(store, wh.CF_MAP, cf_best(ctx, months), months)
    export_maps(store)


def stored_maps(store: wh.Warehouse) -> DataFrame:
    """Both stored maps in one shape, labelled by feed."""
    none = F.lit(None).cast("string")
    ndt = store.read(wh.NDT_MAP).select(
        F.lit(NDT_SOURCE).alias("feed"), "cohort", "year", "month", "client_city",
        "client_country_code", "server_city", "server_country_code",
        none.alias("server_airport_code"))
    cf = store.read(wh.CF_MAP).select(
        F.lit(CF_SOURCE).alias("feed"), "cohort", "year", "month", "client_city",
        "client_country_code", none.alias("server_city"), none.alias("server_country_code"),
        "server_airport_code")
    return ndt.unionByName(cf)


def requested_months(first=None, last=None) -> list[tuple[int, int]]:
    """The months of [first, last]. One month given alone is the whole range."""
    if first is None and last is None:
        first, last = DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH
    return _months(first or last, last or first)


def refresh_best_servers(spark: SparkSession, root: str, first=None, last=None,
                         warehouse: str | None = None) -> DataFrame:
    """Recompute and store both feeds' maps for every requested month and
    export them; in the given warehouse folder, other months stay."""
    store = open_warehouse(spark, "best-servers", warehouse)
    refresh_maps(Context(spark, root, store), store, requested_months(first, last))
    return stored_maps(store)


def best_server_churn(spark: SparkSession, root: str, first=DEFAULT_FIRST_MONTH,
                      last=DEFAULT_LAST_MONTH) -> DataFrame:
    """Per feed, cohort, client city and month: best servers kept from the
    previous month, added and dropped."""
    ctx = Context(spark, root)
    months = _months(first, last)
    lo, hi = months[0], months[-1]
    ndt = bs.server_churn(
        ndt_best(ctx, months).select(*bs.GROUP, F.struct("server_city", "server_country_code")
                                     .alias("server")), ["server"], lo, hi)
    cf = bs.server_churn(
        cf_best(ctx, months).select(*bs.GROUP, F.struct("server_airport_code").alias("server")),
        ["server"], lo, hi)
    cols = ["data_source", "cohort", "client_country_code", "client_city", "year", "month",
            "kept", "added", "dropped"]
    return (ndt.withColumn("data_source", F.lit(NDT_SOURCE)).select(*cols)
            .unionByName(cf.withColumn("data_source", F.lit(CF_SOURCE)).select(*cols)))
