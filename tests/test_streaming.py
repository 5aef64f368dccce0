"""Streams over a landing folder: restarts, late files and batch equality."""

import tempfile

from pyspark.sql import functions as F

from pingframe.operators.facts import pick_new_facts
from pingframe.plans.context import Context
from pingframe.plans.flows import Flows
from pingframe.plans.ingest import seed_existing
from pingframe.plans.store import fresh_warehouse
from pingframe.schemas import FACT_COLUMNS, FEED_FLAT_COLUMNS
from pingframe.sources import warehouse as wh
from pingframe.streaming import ingest as streams


def land(spark, src, folder, where):
    """Copy some landed rows into a landing folder as a new file batch."""
    spark.read.parquet(src).where(where).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_picks_up_late_files_without_duplicates(spark, data_root):
    root = f"{data_root}/sf0.001"
    ctx = Context(spark, root)
    landing = tempfile.mkdtemp(prefix="pingframe-landing-")
    ndt_dir, cf_dir = f"{landing}/ndt", f"{landing}/cf"
    store = fresh_warehouse(spark, "test-stream")
    seed_existing(ctx, store)
    checkpoint = f"{store.root}/checkpoints/ingest"

    land(spark, ctx.landed.path("ndt_raw"), ndt_dir, "date < '2024-02-01'")
    land(spark, ctx.landed.path("cf_raw"), cf_dir, "date < '2024-02-01'")
    streams.run_incremental_ingest(ctx, store, ndt_dir, cf_dir, checkpoint,
                                   max_files_per_trigger=1)
    after_first = store.read(wh.FACTS).count()

    # Files that land later, including a replay of rows already processed.
    land(spark, ctx.landed.path("ndt_raw"), ndt_dir, "date >= '2024-02-01'")
    land(spark, ctx.landed.path("cf_raw"), cf_dir, "date >= '2024-02-01'")
    land(spark, ctx.landed.path("ndt_raw"), ndt_dir, "date < '2024-01-10'")
    streams.run_incremental_ingest(ctx, store, ndt_dir, cf_dir, checkpoint)
    facts = store.read(wh.FACTS)
    assert facts.count() > after_first
    assert facts.select("uuid").distinct().count() == facts.count()

    stored = ctx.landed.table("telemetry_store").select(*FACT_COLUMNS)
    batch = stored.unionByName(pick_new_facts(Flows(ctx).accepted(), stored))
    assert {r.uuid for r in facts.collect()} == {r.uuid for r in batch.collect()}

    streams.run_incremental_ingest(ctx, store, ndt_dir, cf_dir, checkpoint)
    assert store.read(wh.FACTS).count() == facts.count()


def test_batch_is_complete_before_its_steps_read_it(spark, data_root):
    """Its rows, a repeated one and one without an id among them, are computed
    once, and before the first step."""
    root = f"{data_root}/sf0.001"
    store = fresh_warehouse(spark, "test-batch")
    ctx = Context(spark, root, store)
    seed_existing(ctx, store)
    computed, seen = spark.sparkContext.accumulator(0), []

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    class Loader(streams.BatchLoader):
        def keep_rejects(self, batch, key):
            seen.append(computed.value)
            super().keep_rejects(batch, key)

        def load(self, batch):
            super().load(batch)
            seen.append(computed.value)

    flat = streams.flat_stream(ctx.ndt(), ctx.cf()).select(*FEED_FLAT_COLUMNS)
    one = flat.limit(1)
    rows = flat.unionByName(one).unionByName(one.withColumn("uuid", F.lit(None).cast("string"))).checkpoint()
    Loader(ctx, store)(rows.mapInArrow(counted, rows.schema), 0)
    assert seen == [rows.count()] * 2
    facts = store.read(wh.FACTS)
    stored = ctx.landed.table("telemetry_store").select(*FACT_COLUMNS)
    expected = stored.unionByName(pick_new_facts(Flows(ctx).accepted().checkpoint(), stored))
    assert {r.uuid for r in facts.collect()} == {r.uuid for r in expected.collect()}
    assert facts.count() == expected.count()


def test_country_stream_restart(spark, data_root):
    root = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="pingframe-landing-")
    ndt_dir, cf_dir = f"{landing}/ndt", f"{landing}/cf"
    out = tempfile.mkdtemp(prefix="pingframe-countries-")
    sink, checkpoint = f"{out}/sink", f"{out}/checkpoint"
    land(spark, f"{root}/ndt_raw.parquet", ndt_dir, "date < '2024-02-01'")
    land(spark, f"{root}/cf_raw.parquet", cf_dir, "date < '2024-02-01'")
    streams.run_starlink_countries(spark, ndt_dir, cf_dir, sink, checkpoint)
    land(spark, f"{root}/ndt_raw.parquet", ndt_dir, "date >= '2024-02-01'")
    land(spark, f"{root}/cf_raw.parquet", cf_dir, "date >= '2024-02-01'")
    streams.run_starlink_countries(spark, ndt_dir, cf_dir, sink, checkpoint)
    got = [r.country_code for r in streams.read_country_sink(spark, sink).collect()]
    assert len(got) == len(set(got))
    ndt = spark.read.parquet(f"{root}/ndt_raw.parquet").where("client.Network.ASNumber = 14593")
    cf = spark.read.parquet(f"{root}/cf_raw.parquet").where("clientASN = 14593")
    expected = {r[0] for r in ndt.select("client.Geo.CountryCode").union(
        cf.select("clientCountry")).where(F.col("CountryCode").isNotNull()).distinct().collect()}
    assert set(got) == expected


def test_streams_read_feeds_stored_as_files_folders_and_partitions(spark, data_root):
    source = f"{data_root}/sf0.001"
    base = tempfile.mkdtemp(prefix="pingframe-layouts-")
    for name in ("ndt_raw", "cf_raw"):
        rows = spark.read.parquet(f"{source}/{name}.parquet").repartition(3)
        rows.write.parquet(f"{base}/parts/{name}.parquet")
        rows.write.partitionBy("date").parquet(f"{base}/dated/{name}.parquet")
    found = [sorted(r.country_code for r in streams.stream_starlink_countries(spark, root).collect())
             for root in (source, f"{base}/parts", f"{base}/dated")]
    assert found[0] and found[0] == found[1] == found[2]
