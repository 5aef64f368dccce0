"""Loading finished days into the fact table: daily loads, backfills and the
audit of what each step removed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.constants import CF_SOURCE, NDT_SOURCE, STARLINK, TERRESTRIAL
from pingframe.functions import day_sequence
from pingframe.operators.common import cohort_of
from pingframe.operators.facts import pick_new_facts, without_stored
from pingframe.plans.args import as_day, past_day, past_range
from pingframe.plans.context import Context
from pingframe.plans.flows import Flows
from pingframe.plans.store import open_warehouse
from pingframe.schemas import FACT_COLUMNS
from pingframe.sources import warehouse as wh
from pingframe.sources.feeds import between_days

DEFAULT_DAY = dt.date(2024, 1, 15)


# ---------------------------------------------------------------- ledger

def requested_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every calendar day of [first, last] as `pending_date`."""
    return spark.range(1).select(day_sequence(first, last).alias("pending_date"))


def pending_days(spark: SparkSession, ledger: DataFrame, first: dt.date, last: dt.date,
                 skip_recorded: bool = True) -> DataFrame:
    """Days of [first, last] the ledger does not hold; days without raw rows
    are included. Asking for one recorded day is an error unless skipping."""
    days = requested_days(spark, first, last)
    if first == last and not skip_recorded:
        recorded = ledger.where(F.col("processed_date") == F.lit(first)).limit(1).count()
        if recorded:
            raise ValueError(f"day {first} is already loaded")
    # The ledger holds one row per loaded day, so it stays small.
    return days.join(F.broadcast(ledger.select(F.col("processed_date").alias("pending_date"))),
                     "pending_date", "left_anti")


def pending_dates(spark: SparkSession, root: str, first: str | dt.date | None = None,
                  last: str | dt.date | None = None, skip_recorded: bool = False) -> DataFrame:
    """Days of the requested range (default: the feeds' span) not yet loaded.
    Asking for one loaded day alone is an error unless skip_recorded."""
    ctx = Context(spark, root)
    a, b = as_day(first), as_day(last)
    if a is None or b is None:
        lo, hi = ctx.feed_span()
        a, b = a or lo, b or hi
    return pending_days(spark, ctx.landed.table("ingest_ledger"), a, b, skip_recorded)


# ------------------------------------------------------------ warehouse

def seed_existing(ctx: Context, store: wh.Warehouse) -> None:
    """Adopt the landed fact table (read in place) and ledger as the warehouse's
    stored state, when it has none yet."""
    if not store.exists(wh.FACTS):
        store.adopt_facts(ctx.landed.path("telemetry_store"))
    if not store.exists(wh.LEDGER):
        store.append_ledger(ctx.landed.table("ingest_ledger"))


def _recorded(store: wh.Warehouse, day: dt.date) -> bool:
    return store.read(wh.LEDGER).where(F.col("processed_date") == F.lit(day)).limit(1).count() > 0


def load_days(ctx: Context, store: wh.Warehouse, days: DataFrame | dt.date,
              starlink_only: bool = False, flows: Flows | None = None,
              span: tuple[dt.date, dt.date] | None = None) -> None:
    """Append the new tests of the given landing days, then record the days.
    `span` is the first and last day, needed when there are several.

    Facts are written before the ledger, and only ids, rejects and days not yet
    stored are appended, so a rerun, or a restart after a stop, ends in the
    same tables. Staged rows are checkpointed with the rules they break, so
    those set aside are stored without reading the feeds again.
    """
    span = span or (days, days)
    flows = flows or Flows(ctx, days, starlink_only, materialize=True, span=span)
    checked = flows.checked() if flows.counted else flows.checked().checkpoint(eager=True)
    store.add_rejects(wh.FACTS, checked.where(~F.col("accepted")), "source_date", *span)
    for feed, (_, rejected) in ((NDT_SOURCE, flows.ndt_stage), (CF_SOURCE, flows.cf_stage)):
        store.add_rejects(f"staged_{'ndt' if feed == NDT_SOURCE else 'cf'}",
                          rejected.withColumn("data_source", F.lit(feed)), "date", *span)
    accepted = checked.where(F.col("accepted")).drop("accepted", "reasons")
    store.append_facts(pick_new_facts(accepted, store.read(wh.FACTS)))
    if isinstance(days, dt.date):
        ledger_rows = ctx.spark.range(1).select(F.lit(days).alias("processed_date"))
    else:
        ledger_rows = days.select(F.col("pending_date").alias("processed_date"))
    # The ledger holds one row per loaded day, so it stays small.
    store.append_ledger(ledger_rows.join(F.broadcast(store.read(wh.LEDGER)), "processed_date", "left_anti")
                        .checkpoint())


def ingest_one_day(ctx: Context, store: wh.Warehouse, day: dt.date, force: bool = False,
                   starlink_only: bool = False) -> bool:
    """Load one finished day unless the ledger holds it (or `force`); also
    store the day's per-feed stage counts. True when the day was loaded."""
    if _recorded(store, day) and not force:
        return False
    flows = Flows(ctx, day, starlink_only, counted=True)
    counts = stage_counts_frame(ctx, store.read(wh.FACTS), day, starlink_only, flows)
    counts.withColumn("processed_date", F.lit(day)).write.mode("append").parquet(
        store.audit_path("stage_counts"))
    load_days(ctx, store, day, starlink_only, flows)
    return True


def backfill(ctx: Context, store: wh.Warehouse, first: dt.date, last: dt.date,
             starlink_only: bool = False) -> None:
    """Load every unrecorded day of [first, last] in one job.

    Equal to daily loads run newest day first: per new id the newest landing
    day wins, then the first feed. Every pending day is recorded, even one
    without rows.
    """
    pending = pending_days(ctx.spark, store.read(wh.LEDGER), first, last).checkpoint(eager=True)
    load_days(ctx, store, pending, starlink_only, span=(first, last))


def _ingest_query(spark, root, day, force, starlink_only, label, warehouse) -> DataFrame:
    store = open_warehouse(spark, label, warehouse)
    ctx = Context(spark, root, store)
    seed_existing(ctx, store)
    ingest_one_day(ctx, store, past_day(day or DEFAULT_DAY), force, starlink_only)
    return store.read(wh.FACTS)


def ingest_day(spark: SparkSession, root: str, day: str | dt.date | None = None,
               force: bool = False, warehouse: str | None = None) -> DataFrame:
    """Load one finished day of both feeds for the studied networks; returns
    the fact table afterwards. Given a warehouse folder, the load continues
    from the tables, lookups and maps stored there."""
    return _ingest_query(spark, root, day, force, False, "ingest-day", warehouse)


def ingest_day_starlink_only(spark: SparkSession, root: str, day: str | dt.date | None = None,
                             force: bool = False, warehouse: str | None = None) -> DataFrame:
    """Load one finished day of satellite-network tests only."""
    return _ingest_query(spark, root, day, force, True, "ingest-day-starlink", warehouse)


def backfill_range(spark: SparkSession, root: str, first: str | dt.date | None = None,
                   last: str | dt.date | None = None,
                   starlink_only: bool = False, warehouse: str | None = None) -> DataFrame:
    """Load every unprocessed day of [first, last] (default: the feeds' span).
    Only finished days can be loaded. Given a warehouse folder, the load
    continues from the tables, lookups and maps stored there."""
    store = open_warehouse(spark, "backfill", warehouse)
    ctx = Context(spark, root, store)
    a, b = as_day(first), as_day(last)
    if a is None or b is None:
        lo, hi = ctx.feed_span()
        a, b = a or lo, b or hi
    a, b = past_range(a, b)
    seed_existing(ctx, store)
    backfill(ctx, store, a, b, starlink_only)
    return store.read(wh.FACTS)


def backfilled_facts(ctx: Context, first: dt.date | None = None,
                     last: dt.date | None = None) -> DataFrame:
    """The fact table a default backfill leaves, without storing it."""
    if first is None or last is None:
        lo, hi = ctx.feed_span()
        first, last = first or lo, last or hi
    stored = ctx.landed.table("telemetry_store").select(*FACT_COLUMNS)
    pending = pending_days(ctx.spark, ctx.landed.table("ingest_ledger"), first, last)
    fresh = pick_new_facts(Flows(ctx, pending, span=(first, last)).accepted().checkpoint(), stored)
    return stored.unionByName(fresh)


def append_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts plus, for every id not stored, one row from the
    accepted unified rows of all landing days. Stored rows always win."""
    ctx = Context(spark, root)
    stored = ctx.landed.table("telemetry_store").select(*FACT_COLUMNS)
    return stored.unionByName(pick_new_facts(Flows(ctx).accepted().checkpoint(), stored))


# ---------------------------------------------------------------- audit

def stage_counts_frame(ctx: Context, stored: DataFrame, day: dt.date,
                       starlink_only: bool = False, flows: Flows | None = None) -> DataFrame:
    """Per feed, what one daily load stages, sets aside, removes by cohort,
    matches to a city, cannot locate, rejects at the end and inserts."""
    flows = flows or Flows(ctx, day, starlink_only)
    ndt = flows.ndt_marked().withColumn("pop_known", F.lit(True))
    cf = flows.cf_marked()
    cols = ["asn", "server_valid", "city_matched", "pop_known"]
    marked = (ndt.select(F.lit(NDT_SOURCE).alias("data_source"), *cols)
              .unionByName(cf.select(F.lit(CF_SOURCE).alias("data_source"), *cols)))
    cohort = cohort_of(F.col("asn"))
    valid = F.col("server_valid")
    steps = marked.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(~valid & (cohort == F.lit(TERRESTRIAL))).alias("removed_terrestrial"),
        F.count_if(~valid & (cohort == F.lit(STARLINK))).alias("removed_starlink"),
        F.count_if(valid & F.col("city_matched")).alias("client_city_matched"),
        F.count_if(valid & ~F.col("pop_known")).alias("unknown_pop"))
    set_aside = (flows.ndt_stage[1].select(F.lit(NDT_SOURCE).alias("data_source"))
                 .unionByName(flows.cf_stage[1].select(F.lit(CF_SOURCE).alias("data_source")))
                 .groupBy("data_source").agg(F.count(F.lit(1)).alias("stage_rejected")))
    checked = flows.checked()
    final = checked.groupBy("data_source").agg(
        F.count_if(~F.col("accepted")).alias("final_rejected"))
    accepted = checked.where(F.col("accepted")).drop("accepted", "reasons")
    inserted = pick_new_facts(accepted, stored).groupBy("data_source").agg(
        F.count(F.lit(1)).alias("inserted"))
    sources = ctx.spark.createDataFrame([(NDT_SOURCE,), (CF_SOURCE,)], "data_source string")
    out = sources
    for part in (steps, set_aside, final, inserted):
        out = out.join(part, "data_source", "left")
    names = ["staged", "stage_rejected", "removed_terrestrial", "removed_starlink",
             "client_city_matched", "unknown_pop", "final_rejected", "inserted"]
    return out.select("data_source", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                       for n in names])


def stage_counts(spark: SparkSession, root: str, day: str | dt.date | None = None,
                 starlink_only: bool = False) -> DataFrame:
    """Audit of one daily load against the stored facts, without writing."""
    ctx = Context(spark, root)
    stored = ctx.landed.table("telemetry_store").select("uuid")
    day = as_day(day) or DEFAULT_DAY
    flows = Flows(ctx, day, starlink_only, materialize=True, counted=True)
    return stage_counts_frame(ctx, stored, day, starlink_only, flows)


def load_gap_report(spark: SparkSession, root: str, first: str | dt.date | None = None,
                    last: str | dt.date | None = None) -> DataFrame:
    """Landed rows, loadable tests and those missing from the stored facts, per
    day of [first, last] (default: the feeds' span) and feed. A day in the
    ledger with missing tests is one that range loads skip by mistake."""
    ctx = Context(spark, root)
    a, b = as_day(first), as_day(last)
    if a is None or b is None:
        lo, hi = ctx.feed_span()
        a, b = a or lo, b or hi
    requested = requested_days(spark, a, b)
    keys = ["day", "data_source"]
    sources = F.explode(F.array(F.lit(NDT_SOURCE), F.lit(CF_SOURCE)))
    ledger = ctx.landed.table("ingest_ledger").select(F.col("processed_date").alias("day"), F.lit(True).alias("recorded")).distinct()
    days = requested.select(F.col("pending_date").alias("day"), sources.alias("data_source"))
    landed = [between_days(feed, a, b).groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("landed_rows"))
              .withColumn("data_source", F.lit(name)) for feed, name in ((ctx.ndt(), NDT_SOURCE), (ctx.cf(), CF_SOURCE))]
    tests = (Flows(ctx, requested, span=(a, b)).accepted()
             .select(F.col("source_date").alias("day"), "data_source", "uuid").distinct().checkpoint())
    missing = without_stored(tests, ctx.landed.table("telemetry_store"))
    report = days.join(ledger, "day", "left").join(landed[0].unionByName(landed[1]), keys, "left")
    for rows, name in ((tests, "loadable_tests"), (missing, "missing_tests")):
        report = report.join(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys, "left")
    return report.select(*keys, F.coalesce("recorded", F.lit(False)).alias("in_ledger"), *[
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("landed_rows", "loadable_tests", "missing_tests")])
