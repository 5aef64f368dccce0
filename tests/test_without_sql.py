"""Jobs whose result no reference SQL states: checked against brute force
computations and exact round trips."""

import datetime as dt
from collections import defaultdict

from pingframe.constants import STARLINK_ASN
from pingframe.plans import ingest, reports
from pingframe.plans.context import Context
from pingframe.schemas import FACT_COLUMNS


def test_approximate_quantiles_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    facts = ingest.backfilled_facts(Context(spark, root)).collect()
    groups = defaultdict(lambda: ([], []))
    for r in facts:
        cohort = "starlink" if r.asn == STARLINK_ASN else "terrestrial"
        key = (r.data_source, cohort, r.client_country_code, r.test_time.year, r.test_time.month)
        if r.download_latency_ms is not None:
            groups[key][0].append(r.download_latency_ms)
        if r.upload_latency_ms is not None:
            groups[key][1].append(r.upload_latency_ms)

    def ok(values, got, q):
        if not values:
            return got is None
        v = sorted(values)
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == got]
        return any(abs(r - q * n) <= max(1, 0.01 * n) for r in ranks)

    out = reports.latency_quantiles_approx(spark, root).collect()
    assert len(out) == len(groups)
    for r in out:
        down, up = groups[(r.data_source, r.cohort, r.client_country_code, r.year, r.month)]
        assert (r.n_download, r.n_upload) == (len(down), len(up))
        assert ok(down, r.p50_download_latency_ms, 0.5) and ok(down, r.p99_download_latency_ms, 0.99)
        assert ok(up, r.p50_upload_latency_ms, 0.5) and ok(up, r.p99_upload_latency_ms, 0.99)


def render(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00"
    return str(v)


def test_starlink_only_load_adds_only_satellite_tests(spark, data_root):
    root = f"{data_root}/sf0.01"
    stored = {r.uuid for r in spark.read.parquet(f"{root}/telemetry_store.parquet").collect()}
    after = ingest.ingest_day_starlink_only(spark, root).collect()
    uuids = [r.uuid for r in after]
    assert len(uuids) == len(set(uuids))
    assert stored <= set(uuids)
    new = [r for r in after if r.uuid not in stored]
    assert new and all(r.asn == STARLINK_ASN for r in new)
    full = {r.uuid for r in ingest.ingest_day(spark, root).collect()} - stored
    satellite_full = {r.uuid for r in ingest.ingest_day(spark, root).collect()
                      if r.uuid not in stored and r.asn == STARLINK_ASN}
    assert {r.uuid for r in new} >= satellite_full
    assert len(FACT_COLUMNS) == len(after[0])
    assert full
