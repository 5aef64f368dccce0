"""Filtering and flattening of the two feeds on hand-worked rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from pingframe.functions import lower_median
from pingframe.operators import feeds
from pingframe.operators.facts import narrow_metrics
from tests.builders import cf_frame, cf_row, ndt_frame, ndt_row


def test_lower_median(spark):
    df = spark.createDataFrame([([4.0, 1.0, 3.0, 2.0],), ([3.0, 1.0, 2.0],), ([5.0, None, 1.0],),
                                ([],), (None,), ([None],)], "a array<double>")
    got = [r[0] for r in df.select(lower_median(F.col("a"))).collect()]
    assert got == [2.0, 2.0, 1.0, None, None, None]


def test_ndt_last_sample_feeds_units(spark):
    df = ndt_frame(spark, [ndt_row(throughput=93.123456, download=((9000, 100), (12500, 1234)))])
    row = narrow_metrics(feeds.ndt_normalize(df)).collect()[0]
    assert row.download_throughput_mbps == Decimal("93.12346")
    assert row.download_latency_ms == 13
    assert row.download_jitter_ms == Decimal("1.23400")
    assert (row.upload_throughput_mbps, row.upload_latency_ms, row.upload_jitter_ms) == (
        None, None, None)


def test_ndt_no_search_back_for_rtt(spark):
    df = ndt_frame(spark, [ndt_row(download=((9000, 1), (None, None)))])
    assert feeds.ndt_quality_filter(df).count() == 0


def test_ndt_zero_rtt_still_assigns_throughput(spark):
    df = ndt_frame(spark, [ndt_row(download=((0, 0),), upload=((400, 10),))])
    row = narrow_metrics(feeds.ndt_normalize(df)).collect()[0]
    assert row.download_throughput_mbps is not None and row.upload_throughput_mbps is not None
    assert (row.download_latency_ms, row.upload_latency_ms) == (0, 0)


def test_ndt_filter_edges(spark):
    rows = [
        ndt_row(uuid="nan", throughput=float("nan")),
        ndt_row(uuid="neg", throughput=-1.0),
        ndt_row(uuid="zero", throughput=0.0),
        ndt_row(uuid="null", throughput=None),
        ndt_row(uuid="blank-country", country=""),
        ndt_row(uuid="empty-array", download=()),
        ndt_row(uuid="no-direction", download=None),
    ]
    kept = {r.uuid for r in feeds.ndt_quality_filter(ndt_frame(spark, rows))
            .select(F.col("a.UUID").alias("uuid")).collect()}
    assert kept == {"nan", "neg"}
    flat = narrow_metrics(feeds.ndt_normalize(ndt_frame(spark, rows))).where("uuid = 'nan'")
    assert flat.collect()[0].download_throughput_mbps is None


def test_cf_medians_and_units(spark):
    df = cf_frame(spark, [cf_row(down_bps=(1e6, 4e6, 2e6, 3e6), down_lat=(10.5, 30.0))])
    row = narrow_metrics(feeds.cf_normalize(df)).collect()[0]
    assert row.download_throughput_mbps == Decimal("2.00000")
    assert row.download_latency_ms == 11


def test_cf_needs_both_directions(spark):
    rows = [cf_row(uuid="ok"), cf_row(uuid="empty-up", up_bps=()),
            cf_row(uuid="null-up", up_bps=None), cf_row(uuid="zero-lat", up_lat=(0.0,)),
            cf_row(uuid="null-elements", up_bps=(None,))]
    kept = {r[0] for r in feeds.cf_quality_filter(cf_frame(spark, rows))
            .select("measurementUUID").collect()}
    assert kept == {"ok", "null-elements"}


def test_blank_to_null_keeps_spaces(spark):
    rows = [ndt_row(uuid="a", city="", region=" ")]
    flat = feeds.ndt_normalize(ndt_frame(spark, rows))
    cf = feeds.cf_normalize(cf_frame(spark, [cf_row(city=" x ")]))
    out = feeds.blank_feeds_to_null(flat, cf).orderBy("feed").collect()
    assert len(out) == 2
    cf_out, ndt_out = out
    assert ndt_out.client_city is None and ndt_out.client_region == " "
    assert cf_out.client_city == " x " and cf_out.server_city is None
