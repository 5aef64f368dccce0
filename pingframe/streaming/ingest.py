"""Restartable streams over newly landed raw files.

Both feeds are read as file streams; every micro-batch runs the daily
transforms on what just landed and appends only test ids not yet stored.
Progress lives in a checkpoint under the shared checkpoint folder, so a
restart resumes where it stopped, a replayed batch adds nothing (the append
is an anti join on the stored ids), and files that land late are picked up
by the next run. No watermark is used: it would drop late rows, and the
stored-id anti join already removes repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from pingframe.constants import CF_SOURCE, NDT_SOURCE, STARLINK_ASN
from pingframe.operators import facts, feeds
from pingframe.plans.context import Context
from pingframe.plans.ingest import seed_existing
from pingframe.plans.store import open_warehouse
from pingframe.schemas import CF_FLAT_COLUMNS, CF_RAW, FEED_FLAT_COLUMNS, NDT_FLAT_COLUMNS, NDT_RAW
from pingframe.sources import warehouse as wh


def feed_stream(spark: SparkSession, path: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files under `path`."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_feed(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where to stream a landed feed from: path and file name filter.

    A feed stored as a folder (of part files or of partitions) is streamed
    from that folder; one stored as a single file, from the folder it lies in.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{root}/{name}.parquet", None
    return root, f"{name}.parquet"


def flat_stream(ndt_raw: DataFrame, cf_raw: DataFrame) -> DataFrame:
    """Both feeds filtered and flattened (stateless), in one stacked shape."""
    return feeds.stack_feeds(feeds.ndt_flatten(feeds.ndt_quality_filter(ndt_raw)),
                             feeds.cf_flatten(feeds.cf_quality_filter(cf_raw)))


REJECTS = "streamed_rejects"
REJECT = StructType([StructField("data_source", StringType()), StructField("step", StringType()), StructField("date", DateType()),
                     StructField("uuid", StringType()), StructField("reasons", ArrayType(StringType())), StructField("row", StringType())])


class BatchLoader:
    """Runs micro-batches of flattened rows into the fact table, and keeps the
    rows that the constraints set aside."""

    def __init__(self, ctx: Context, store: wh.Warehouse):
        self.ctx = ctx
        self.store = store
        # Build every lookup before the stream starts; batches reuse them.
        self.asns = ctx.ingest_asns
        self.client_index = ctx.client_index
        self.server_index = ctx.server_index
        self.airports = ctx.airport_table
        self.ndt_map = ctx.ndt_sets
        self.cf_map = ctx.cf_sets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # The steps below read the batch from many scans that start together.
            # Unless it is complete by then, every executor computes it again.
            batch.count()
            self.keep_rejects(batch, f"ingest-{batch_id}")
            self.load(batch)
        finally:
            batch.unpersist()

    def _feeds(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (batch.where(F.col("feed") == F.lit(NDT_SOURCE)).select(*NDT_FLAT_COLUMNS),
                batch.where(F.col("feed") == F.lit(CF_SOURCE)).select(*CF_FLAT_COLUMNS))

    def _checked(self, ndt_staged: DataFrame, cf_staged: DataFrame) -> DataFrame:
        return facts.check_facts(facts.unify(
            facts.ndt_standardized(ndt_staged, self.ndt_map, self.client_index, self.server_index),
            facts.cf_standardized(cf_staged, self.cf_map, self.client_index, self.airports)))

    def load(self, batch: DataFrame) -> None:
        """Append the batch's test ids that are not stored yet."""
        ndt_flat, cf_flat = self._feeds(batch)
        checked = self._checked(facts.stage_ndt(ndt_flat, self.asns)[0], facts.stage_cf(cf_flat, self.asns)[0])
        accepted = checked.where(F.col("accepted")).drop("accepted", "reasons").checkpoint(eager=True)
        self.store.append_facts(facts.pick_new_facts(accepted, self.store.read(wh.FACTS)))

    def keep_rejects(self, batch: DataFrame, key: str) -> None:
        """Store the batch's rejected rows whole, with their reasons. Each row
        is judged by itself, as if it had no copies. A replayed batch has the
        same key and adds nothing."""
        ndt_flat, cf_flat = self._feeds(batch)
        ndt, ndt_rejected = facts.conform_flat(ndt_flat, self.asns, NDT_FLAT_COLUMNS, facts.NDT_STAGE_CHECKS)
        cf, cf_rejected = facts.conform_flat(cf_flat, self.asns, CF_FLAT_COLUMNS, facts.CF_STAGE_CHECKS)
        final = self._checked(ndt, cf).where(~F.col("accepted")).drop("accepted")

        def kept(rows: DataFrame, source: Column, step: str, day: str) -> DataFrame:
            return rows.select(source.alias("data_source"), F.lit(step).alias("step"), F.col(day).alias("date"), "uuid", "reasons",
                               F.to_json(F.struct(*[c for c in rows.columns if c != "reasons"])).alias("row"))

        self.store.append_once(REJECTS, key, kept(ndt_rejected, F.lit(NDT_SOURCE), "staging", "date")
                               .unionByName(kept(cf_rejected, F.lit(CF_SOURCE), "staging", "date"))
                               .unionByName(kept(final, F.col("data_source"), "facts", "source_date")))


def run_feeds(ctx: Context, ndt_path: str, cf_path: str, checkpoint: str, each: Callable[[DataFrame, int], None],
              ndt_glob: str | None = None, cf_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pass everything landed so far to `each`, batch by batch, then stop
    (availableNow)."""
    spark = ctx.spark
    stream = flat_stream(
        feed_stream(spark, ndt_path, NDT_RAW, ndt_glob, max_files_per_trigger),
        feed_stream(spark, cf_path, CF_RAW, cf_glob, max_files_per_trigger))
    query = (stream.select(*FEED_FLAT_COLUMNS).writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_incremental_ingest(ctx: Context, store: wh.Warehouse, ndt_path: str, cf_path: str, checkpoint: str,
                           ndt_glob: str | None = None, cf_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load everything landed so far into the warehouse."""
    return run_feeds(ctx, ndt_path, cf_path, checkpoint, BatchLoader(ctx, store), ndt_glob, cf_glob, max_files_per_trigger)


def incremental_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stream both landed feeds into a warehouse holding the landed facts;
    returns the fact table after all landed data is processed. Given the same
    warehouse folder again, the stream resumes where it stopped."""
    store = open_warehouse(spark, "stream-ingest", warehouse)
    ctx = Context(spark, root, store)
    seed_existing(ctx, store)
    (ndt, ndt_glob), (cf, cf_glob) = (landed_feed(spark, ctx.landed.root, t) for t in ("ndt_raw", "cf_raw"))
    run_incremental_ingest(ctx, store, ndt, cf, f"{store.root}/checkpoints/ingest", ndt_glob, cf_glob)
    return store.read(wh.FACTS)


def read_stream_rejects(store: wh.Warehouse) -> DataFrame:
    """data_source, step, date, uuid and reason of the rows set aside, each once."""
    return (store.read_appended(REJECTS, REJECT)
            .select("data_source", "step", "date", "uuid", F.explode("reasons").alias("reason")).distinct())


def stream_rejected_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stream both landed feeds and keep every row that the constraints set
    aside, whole and with its reasons, so that bad data can be traced."""
    store = open_warehouse(spark, "stream-rejects", warehouse)
    ctx = Context(spark, root, store)
    loader = BatchLoader(ctx, store)
    (ndt, ndt_glob), (cf, cf_glob) = (landed_feed(spark, ctx.landed.root, t) for t in ("ndt_raw", "cf_raw"))
    run_feeds(ctx, ndt, cf, f"{store.root}/checkpoints/rejects",
              lambda batch, number: loader.keep_rejects(batch, f"rejects-{number}"), ndt_glob, cf_glob)
    return read_stream_rejects(store)


def starlink_country_stream(ndt_raw: DataFrame, cf_raw: DataFrame) -> DataFrame:
    """The country of every satellite-network test."""
    a = (ndt_raw.where(F.col("client.Network.ASNumber") == F.lit(STARLINK_ASN))
         .select(F.col("client.Geo.CountryCode").alias("country_code")))
    b = (cf_raw.where(F.col("clientASN") == F.lit(STARLINK_ASN))
         .select(F.col("clientCountry").alias("country_code")))
    return a.unionByName(b).where(F.col("country_code").isNotNull())


def run_starlink_countries(spark: SparkSession, ndt_path: str, cf_path: str, sink: str,
                           checkpoint: str, ndt_glob: str | None = None,
                           cf_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the countries of newly landed tests to `sink`, then stop.

    A batch is reduced to its distinct countries before anything is shuffled,
    and those already stored are left out, so a replayed batch adds nothing.
    """
    def add_unseen(batch: DataFrame, batch_id: int) -> None:
        known = F.broadcast(read_country_sink(batch.sparkSession, sink))
        fresh = batch.distinct().join(known, "country_code", "left_anti").checkpoint()
        fresh.coalesce(1).write.mode("append").parquet(sink)

    spark.createDataFrame([], "country_code string").write.mode("append").parquet(sink)
    stream = starlink_country_stream(
        feed_stream(spark, ndt_path, NDT_RAW, ndt_glob, max_files_per_trigger),
        feed_stream(spark, cf_path, CF_RAW, cf_glob, max_files_per_trigger))
    query = (stream.writeStream.foreachBatch(add_unseen)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_country_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("country_code string").parquet(sink)


def stream_starlink_countries(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The set of countries with satellite-network tests, maintained as both
    landed feeds stream in; resumes in a warehouse folder given again."""
    store = open_warehouse(spark, "stream-countries", warehouse)
    sink = f"{store.root}/tables/streamed_countries"
    (ndt, ndt_glob), (cf, cf_glob) = (landed_feed(spark, root, t) for t in ("ndt_raw", "cf_raw"))
    run_starlink_countries(spark, ndt, cf, sink, f"{store.root}/checkpoints/countries", ndt_glob, cf_glob)
    return read_country_sink(spark, sink)
