"""Stored-table jobs: reruns, backfills, maps, exports and seed files."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pingframe.constants import CF_SOURCE, NDT_SOURCE
from pingframe.operators.facts import check_facts, pick_new_facts
from pingframe.plans import feeds, ingest, servers
from pingframe.plans.context import Context
from pingframe.plans.store import fresh_warehouse
from pingframe.schemas import FACT_COLUMNS
from pingframe.sources import warehouse as wh
from pingframe.sources.export import read_csv_text, write_csv
from pingframe.sources.seeds import read_seed_csv
from tests.builders import cf_frame, cf_row, ndt_frame, ndt_row, ts


def unified_row(uuid, source, day, loss="0.00100", throughput="1.00000", city="Delft"):
    return (uuid, ts(f"{day} 10:00:00"), city, None, "NL", "Amsterdam", "NL", 100, source,
            Decimal(loss) if loss is not None else None, Decimal(throughput), 10, Decimal("1"),
            None, None, None, dt.date.fromisoformat(day))


UNIFIED_SCHEMA = (
    "uuid string, test_time timestamp, client_city string, client_region string, "
    "client_country_code string, server_city string, server_country_code string, asn int, "
    "data_source string, packet_loss_rate decimal(38,5), download_throughput_mbps decimal(38,5), "
    "download_latency_ms int, download_jitter_ms decimal(38,5), upload_throughput_mbps "
    "decimal(38,5), upload_latency_ms int, upload_jitter_ms decimal(38,5), source_date date")


def test_fact_checks_reject_null_loss_and_range(spark):
    rows = [unified_row("a", CF_SOURCE, "2024-01-01", loss=None),
            unified_row("b", NDT_SOURCE, "2024-01-01", throughput="100000"),
            unified_row("c", NDT_SOURCE, "2024-01-01")]
    out = {r.uuid: (r.accepted, list(r.reasons)) for r in
           check_facts(spark.createDataFrame(rows, UNIFIED_SCHEMA)).collect()}
    assert out == {"a": (False, ["null:packet_loss_rate"]),
                   "b": (False, ["out_of_range:download_throughput_mbps"]),
                   "c": (True, [])}


def test_pick_prefers_newest_day_then_first_feed(spark):
    rows = [unified_row("x", CF_SOURCE, "2024-01-02", city="cf-new"),
            unified_row("x", NDT_SOURCE, "2024-01-02", city="ndt-new"),
            unified_row("x", NDT_SOURCE, "2024-01-01", city="ndt-old"),
            unified_row("s", NDT_SOURCE, "2024-01-02", city="stored-copy")]
    accepted = spark.createDataFrame(rows, UNIFIED_SCHEMA)
    stored = spark.createDataFrame([("s",)], "uuid string")
    picked = pick_new_facts(accepted, stored).collect()
    assert [(r.uuid, r.client_city, r.data_source) for r in picked] == [("x", "ndt-new", NDT_SOURCE)]
    again = pick_new_facts(accepted, accepted.select("uuid"))
    assert again.count() == 0


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def facts_of(store):
    return sorted(tuple(r) for r in store.read(wh.FACTS).select(*FACT_COLUMNS).collect())


def test_daily_load_rerun_adds_nothing(spark, small):
    ctx = Context(spark, small)
    store = fresh_warehouse(spark, "test-rerun")
    ingest.seed_existing(ctx, store)
    day = dt.date(2024, 1, 15)
    assert ingest.ingest_one_day(ctx, store, day)
    first = facts_of(store)
    assert not ingest.ingest_one_day(ctx, store, day)
    assert ingest.ingest_one_day(ctx, store, day, force=True)
    assert facts_of(store) == first
    assert len({r[0] for r in first}) == len(first)
    ledger = [r.processed_date for r in store.read(wh.LEDGER).collect()]
    assert ledger.count(day) == 1
    counts = spark.read.parquet(store.audit_path("stage_counts"))
    assert counts.where(F.col("processed_date") == F.lit(day)).count() == 4


def test_backfill_equals_daily_loads_newest_first(spark, small):
    ctx = Context(spark, small)
    first, last = dt.date(2024, 1, 13), dt.date(2024, 1, 16)
    batch = fresh_warehouse(spark, "test-backfill")
    ingest.seed_existing(ctx, batch)
    ingest.backfill(ctx, batch, first, last)
    daily = fresh_warehouse(spark, "test-daily")
    ingest.seed_existing(ctx, daily)
    day = last
    while day >= first:
        ingest.ingest_one_day(ctx, daily, day)
        day -= dt.timedelta(days=1)
    assert facts_of(batch) == facts_of(daily)
    recorded = {r.processed_date for r in batch.read(wh.LEDGER).collect()}
    assert all(first + dt.timedelta(days=i) in recorded for i in range(4))
    before = facts_of(batch)
    ingest.backfill(ctx, batch, first, last)
    assert facts_of(batch) == before


def test_rows_set_aside_are_stored_without_reading_the_feeds_again(spark, tmp_path):
    ndt_frame(spark, [ndt_row(), ndt_row("no-country", server_country=None)]).write.parquet(f"{tmp_path}/ndt_raw.parquet")
    cf_frame(spark, [cf_row(), cf_row("no-pop", pop=None)]).write.parquet(f"{tmp_path}/cf_raw.parquet")
    ctx = Context(spark, str(tmp_path))
    ctx.ingest_asns = spark.createDataFrame([(100,)], "asn bigint")
    ctx.city_table = spark.createDataFrame([], wh.SCHEMAS[wh.CITIES])
    ctx.airport_table = spark.createDataFrame([("AMS", "NL", "Amsterdam")], wh.SCHEMAS[wh.AIRPORTS])
    ctx.ndt_map, ctx.cf_map = (spark.createDataFrame([], wh.SCHEMAS[name]) for name in (wh.NDT_MAP, wh.CF_MAP))
    store = fresh_warehouse(spark, "test-one-read")
    store.empty(wh.LEDGER)
    add_rejects, files = store.add_rejects, {}

    def noting_files(name, rejected, *days):
        files[name] = rejected.inputFiles()
        add_rejects(name, rejected, *days)

    store.add_rejects = noting_files
    day = dt.date(2024, 1, 15)
    ingest.backfill(ctx, store, day, day)
    assert files == {wh.FACTS: [], "staged_ndt": [], "staged_cf": []}
    assert {r.uuid for r in store.read(wh.FACTS).collect()} == {"u1", "c1"}
    assert [[r.uuid for r in store.read_rejects(name).collect()] for name in ("staged_ndt", "staged_cf")] == [
        ["no-country"], ["no-pop"]]


def test_backfill_lazy_plan_matches_job(spark, small):
    ctx = Context(spark, small)
    lazy = sorted(tuple(r) for r in ingest.backfilled_facts(ctx).collect())
    stored = sorted(tuple(r) for r in ingest.backfill_range(spark, small).collect())
    assert lazy == stored


def test_refresh_best_servers_replaces_months_even_when_empty(spark, small):
    ctx = Context(spark, small)
    store = fresh_warehouse(spark, "test-maps")
    servers.seed_maps(ctx, store)
    jan = store.read(wh.NDT_MAP).where("month = 1").count()
    assert jan > 0
    empty = spark.createDataFrame([], store.read(wh.NDT_MAP).schema)
    servers.replace_months(store, wh.NDT_MAP, empty, [(2024, 1)])
    assert store.read(wh.NDT_MAP).where("month = 1").count() == 0
    assert store.read(wh.NDT_MAP).where("month = 2").count() > 0
    servers.refresh_maps(ctx, store, [(2024, 1), (2024, 3)])
    once = sorted(tuple(r) for r in servers.stored_maps(store).collect())
    servers.refresh_maps(ctx, store, [(2024, 1), (2024, 3)])
    assert sorted(tuple(r) for r in servers.stored_maps(store).collect()) == once
    exported = read_csv_text(spark, store.export_path("ndt7_starlink_servers"),
                             ["client_city", "client_country_code", "server_city",
                              "server_country_code", "month", "year"])
    assert exported.count() == store.read(wh.NDT_MAP).where("cohort = 'starlink'").count()


def test_export_round_trip(spark):
    rows = [("u1", ts("2024-01-02 03:04:05.000006"), " Delft ", "", None, Decimal("1.5"), 7)]
    df = spark.createDataFrame(rows, "uuid string, test_time timestamp, client_city string, "
                                     "client_region string, server_city string, "
                                     "loss decimal(10,5), latency int")
    path = tempfile.mkdtemp(prefix="pingframe-export-") + "/out"
    write_csv(df, path)
    write_csv(df, path, mode="append")
    with pytest.raises(Exception):
        write_csv(df, path)
    back = read_csv_text(spark, path, df.columns).collect()
    assert len(back) == 2
    r = back[0]
    assert r.test_time == "2024-01-02 03:04:05.000006+00"
    assert (r.client_city, r.client_region, r.server_city) == (" Delft ", None, None)
    assert (r.loss, r.latency) == ("1.50000", "7")


def test_seed_csv_keeps_quotes_and_na(spark):
    folder = tempfile.mkdtemp(prefix="pingframe-seed-")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b,c\nNA,,"x ""y"", z"\n"multi\nline",nan, NULL \n')
    rows = read_seed_csv(spark, path, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("NA", None, 'x "y", z'), ("multi\nline", "nan", " NULL ")]
    assert read_seed_csv(spark, os.path.join(folder, "missing.csv"), ["a"]).count() == 0


def test_pending_dates_rules(spark, small):
    ledger = spark.createDataFrame([(dt.date(2024, 1, 2),)], "processed_date date")
    days = [r.pending_date for r in ingest.pending_days(
        spark, ledger, dt.date(2024, 1, 1), dt.date(2024, 1, 3)).orderBy("pending_date").collect()]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 3)]
    with pytest.raises(ValueError):
        ingest.pending_days(spark, ledger, dt.date(2024, 1, 3), dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        ingest.pending_days(spark, ledger, dt.date(2024, 1, 2), dt.date(2024, 1, 2),
                            skip_recorded=False)


def test_calendar_periods(spark):
    from pingframe.functions import calendar_periods
    ranges = spark.createDataFrame([(dt.date(2024, 1, 30), dt.date(2024, 3, 2))],
                                   "first_day date, last_day date")
    days = calendar_periods(ranges).count()
    assert days == 33
    months = [(r.year, r.month, r.month_start, r.month_end)
              for r in calendar_periods(ranges, unit="month").orderBy("month").collect()]
    assert months == [(2024, 1, dt.date(2024, 1, 30), dt.date(2024, 1, 31)),
                      (2024, 2, dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                      (2024, 3, dt.date(2024, 3, 1), dt.date(2024, 3, 2))]
    backwards = spark.createDataFrame([(dt.date(2024, 3, 2), dt.date(2024, 1, 1))],
                                      "first_day date, last_day date")
    with pytest.raises(Exception):
        calendar_periods(backwards).collect()


def test_loads_continue_in_a_named_warehouse(spark, small):
    folder = fresh_warehouse(spark, "test-continued").root
    days = [dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    first = {r.uuid for r in ingest.ingest_day(spark, small, days[0], warehouse=folder).collect()}
    store = wh.Warehouse(spark, folder)

    def state():
        rejects = [store.read_rejects(n).count() for n in (wh.FACTS, "staged_ndt", "staged_cf")]
        return facts_of(store), rejects, sorted(r.processed_date for r in store.read(wh.LEDGER).collect())

    ingest.ingest_day(spark, small, days[1], warehouse=folder)
    once = state()
    assert first < {r[0] for r in once[0]} and set(days) <= set(once[2])
    ingest.ingest_day(spark, small, days[0], force=True, warehouse=folder)
    assert state() == once


def test_month_and_day_bounds_reach_the_scan(spark, small):
    # Plans are printed with long filter lists cut off otherwise.
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    samples = plan(servers.cf_latency_samples(spark, small, "2024-02", "2024-02"))
    assert "GreaterThanOrEqual(measurementTime" in samples and "LessThan(measurementTime" in samples
    samples = plan(servers.ndt_latency_samples(spark, small, "2024-02", "2024-02"))
    assert "GreaterThanOrEqual(date" in samples and "LessThan(date" in samples
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_only_finished_days_are_loaded(spark, small):
    for job in (ingest.ingest_day, ingest.ingest_day_starlink_only, ingest.backfill_range):
        with pytest.raises(ValueError):
            job(spark, small, "2099-01-01")


def test_a_loaded_day_asked_for_alone_is_an_error(spark, small):
    loaded = Context(spark, small).landed.table("ingest_ledger").first().processed_date
    with pytest.raises(ValueError):
        ingest.pending_dates(spark, small, loaded, loaded)
    assert ingest.pending_dates(spark, small, loaded, loaded, skip_recorded=True).count() == 0


def test_scan_by_time_covers_the_landed_span(spark, small):
    lo, hi = Context(spark, small).feed_span()
    open_range = feeds.scan_cf(spark, small, by="time").count()
    assert open_range == feeds.scan_cf(spark, small, lo, hi, by="time").count()
