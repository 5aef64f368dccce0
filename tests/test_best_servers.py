"""Thresholds and best servers on hand-worked latencies."""

import pytest

from pingframe.operators import best_servers as bs
from tests.builders import cf_frame, cf_row

SCHEMA = ("cohort string, year int, month int, client_city string, client_country_code string, "
          "server_city string, server_country_code string, download_rtt_us bigint, "
          "upload_rtt_us bigint")


def samples(spark, latencies):
    rows = [("terrestrial", 2024, 1, "Delft", "NL", srv, "NL", lat, None)
            for srv, lat in latencies]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("latencies,threshold,servers", [
    ([("X", 10), ("Y", 20), ("Z", 30)], 10.2, {"X"}),
    ([("X", 10), ("Y", 10), ("Z", 30)], 10.0, {"X", "Y"}),
    ([("X", 0), ("Y", 20), ("Z", 30)], 0.4, set()),
    ([(f"S{i}", i) for i in range(1, 102)], 2.0, {"S1", "S2"}),
])
def test_threshold_and_selection(spark, latencies, threshold, servers):
    df = samples(spark, latencies)
    t = bs.ndt_thresholds(df).collect()
    assert len(t) == 1 and t[0].download_threshold_us == pytest.approx(threshold)
    assert t[0].upload_threshold_us is None
    got = {r.server_city for r in bs.ndt_best_servers(df).collect()}
    assert got == servers


def test_thresholds_ignore_nulls_per_direction(spark):
    rows = [("terrestrial", 2024, 1, "Delft", "NL", "X", "NL", 10, None),
            ("terrestrial", 2024, 1, "Delft", "NL", "Y", "NL", None, 50)]
    t = bs.ndt_thresholds(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (t.download_threshold_us, t.upload_threshold_us) == (10.0, 50.0)


def test_cf_month_ends_at_last_day_midnight(spark):
    rows = [cf_row(uuid="a", time="2024-01-31 00:00:00", pop="AAA", down_lat=(5.0,)),
            cf_row(uuid="b", time="2024-01-31 10:00:00", pop="BBB", down_lat=(1.0,))]
    cohorts = spark.createDataFrame([(100, "terrestrial")], "asn bigint, cohort string")
    s = bs.cf_latency_samples(cf_frame(spark, rows), cohorts, [(2024, 1)])
    assert [r.server_airport_code for r in s.collect()] == ["AAA"]


def test_churn_counts(spark):
    best = spark.createDataFrame([
        ("terrestrial", 2024, 1, "Delft", "NL", "A"), ("terrestrial", 2024, 1, "Delft", "NL", "B"),
        ("terrestrial", 2024, 2, "Delft", "NL", "B"), ("terrestrial", 2024, 2, "Delft", "NL", "C"),
        ("terrestrial", 2024, 3, "Breda", "NL", "D"),
    ], "cohort string, year int, month int, client_city string, client_country_code string, "
       "server_airport_code string")
    out = {(r.client_city, r.month): (r.kept, r.added, r.dropped)
           for r in bs.server_churn(best, ["server_airport_code"], (2024, 1), (2024, 3)).collect()}
    assert out == {("Delft", 2): (1, 1, 1), ("Delft", 3): (0, 0, 2), ("Breda", 3): (0, 1, 0)}
