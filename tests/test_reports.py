"""Reports on small rows with results worked out by hand."""

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from pingframe.operators.geography import distance_km, nearest_place
from pingframe.operators.pairing import nearest_in_time
from pingframe.plans.reports import against_preceding_days
from pingframe.plans.store import fresh_warehouse
from pingframe.plans.trends import join_bad_days, read_summaries, split_series, summarise_periods, update_summaries
from pingframe.schemas import FACTS
from pingframe.sources import warehouse as wh

SERIES = "data_source string, cohort string, client_country_code string, test_date date"


def test_baseline_counts_calendar_days(spark):
    rows = [("FR", 1, 10.0), ("FR", 2, None), ("FR", 3, 30.0), ("FR", 5, 40.0), ("FR", 20, 50.0), ("DE", 4, 0.0),
            ("DE", 5, 7.0)]
    daily = spark.createDataFrame([(c, dt.date(2024, 1, d), m) for c, d, m in rows],
                                  "country string, test_date date, median_download_latency_ms double")
    got = {(r.country, r.test_date.day): (r.baseline_latency_ms, r.baseline_days, r.latency_ratio)
           for r in against_preceding_days(daily, ["country"], 4).collect()}
    assert got == {
        ("FR", 1): (None, 0, None),
        ("FR", 2): (10.0, 1, None),
        ("FR", 3): (10.0, 1, 3.0),
        ("FR", 5): (20.0, 2, 2.0),
        ("FR", 20): (None, 0, None),  # the days before lie too far back
        ("DE", 4): (None, 0, None),
        ("DE", 5): (0.0, 1, None),  # nothing can be compared with zero
    }


def test_incidents_are_unbroken_runs_of_bad_days(spark):
    ratios = {1: 1.5, 2: 2.0, 3: 2.0, 4: 1.49, 5: 9.0, 7: 1.6, 8: None, 9: 1.7}
    daily = spark.createDataFrame([("NDT7", "starlink", "FR", dt.date(2024, 1, d), 10, r) for d, r in ratios.items()]
                                  + [("NDT7", "starlink", "DE", dt.date(2024, 1, 2), 1, 1.5)], SERIES + ", tests long, latency_ratio double")
    found = {(r.client_country_code, r.first_day.day): (r.last_day.day, r.days, r.tests, r.peak_ratio, r.peak_day.day)
             for r in join_bad_days(daily, 1.5).collect()}
    assert found == {("FR", 1): (3, 3, 30, 2.0, 2), ("FR", 5): (5, 1, 10, 9.0, 5), ("FR", 7): (7, 1, 10, 1.6, 7),
                     ("FR", 9): (9, 1, 10, 1.7, 9), ("DE", 2): (2, 1, 1, 1.5, 2)}


def test_series_are_split_where_their_level_changes():
    assert split_series([10.0] * 8 + [20.0] * 8, 7, 0.25) == [8]
    assert split_series([10.0] * 8 + [20.0] * 8 + [5.0] * 9, 7, 0.25) == [8, 16]
    assert split_series([10.0] * 8 + [12.0] * 8, 7, 0.25) == []  # a fifth is too little
    assert split_series([10.0] * 6 + [20.0] * 7, 7, 0.25) == []  # too short
    assert split_series([10.0] * 3 + [20.0] * 11, 7, 0.1) == [7]  # no part is shorter than 7 days
    assert split_series([0.0] * 7 + [1.0] * 7, 7, 0.25) == [7]


def test_distances(spark):
    rows = [(0.0, 0.0, 0.0, 90.0, 6371 * 3.14159265 / 2), (48.8566, 2.3522, 51.5074, -0.1278, 343.56), (10.0, 20.0, 10.0, 20.0, 0.0),
            (0.0, 0.0, 0.0, 180.0, 6371 * 3.14159265), (None, 0.0, 1.0, 1.0, None)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, km double")
    for r in frame.withColumn("got", distance_km(*map(F.col, "abcd"))).collect():
        assert r.got == (None if r.km is None else pytest.approx(r.km, abs=0.05))


def test_nearest_places_equal_brute_force(spark):
    draw = random.Random(2)
    spots = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)] + [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (5.0, 5.0)]
    servers = [("x", f"c{i % 7}", f"s{i:02}", *spot) for i, spot in enumerate(spots[:40] + spots[-3:])] + [("x", "c0", "twin", 5.0, 5.0), ("y", "d", "far", -5.0, -175.0)]
    clients = [(g, i, *spot) for g in "xy" for i, spot in enumerate(spots)]
    a = spark.createDataFrame(clients, "feed string, id int, latitude double, longitude double")
    b = spark.createDataFrame(servers, "feed string, country string, city string, latitude double, longitude double")
    found = {(r.feed, r.id): (r.nearest_country, r.nearest_city) for r in nearest_place(a, b, "feed", ["country", "city"]).collect()}
    pairs = a.alias("a").join(b.alias("b"), "feed").select("feed", "id", "country", "city", distance_km(
        F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")).alias("km")).collect()
    expected = {}
    for r in sorted(pairs, key=lambda r: (r.km, r.country, r.city)):
        expected.setdefault((r.feed, r.id), (r.country, r.city))
    assert found == expected


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i] + [0] * len(b)
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_periods_are_answered_from_daily_summaries(spark):
    def facts(first: int, count: int, day: int):
        rows = [(f"t{first + i}", dt.datetime(2024, 1, day, 12), f"city{i % 30}", "FR", 7, "NDT7", None if i % 10 == 0 else i)
                for i in range(count)]
        frame = spark.createDataFrame(rows, "uuid string, test_time timestamp, client_city string, client_country_code string, asn int, "
                                            "data_source string, download_latency_ms int")
        return frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACTS.fields])

    store = fresh_warehouse(spark, "test-summaries")
    periods = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 1, 4), dt.date(2024, 1, 9))],
                                    "period_start date, period_end date")
    store.append_facts(facts(0, 1000, 3).union(facts(1000, 1000, 5)))
    update_summaries(store)
    update_summaries(store)  # adds nothing
    store.append_facts(facts(2000, 500, 5))
    update_summaries(store)
    assert store.read_appended("daily_summaries", wh.SCHEMAS[wh.LEDGER]).count() == 3
    found = {r.period_start.day: r for r in summarise_periods(read_summaries(store), periods).collect()}
    assert (found[1].tests, found[4].tests) == (2500, 1500)
    assert abs(found[1].client_cities - 30) <= 3 and abs(found[1].p50_download_latency_ms - 417) < 20
    assert found[1].p99_download_latency_ms > 960


@pytest.mark.parametrize("minutes", [0, 5, 60])
def test_nearest_in_time_equals_brute_force(spark, minutes):
    draw = random.Random(9)
    start = dt.datetime(1969, 12, 31, 22, tzinfo=dt.timezone.utc)

    def tests(name: str, count: int):
        return [(draw.choice(["x", "y", None]), start + dt.timedelta(minutes=draw.randint(0, 400)), f"{name}{i:03}") for i in range(count)]

    rows, others = tests("a", 120), tests("b", 60)
    schema = "city string, test_time timestamp, uuid string"
    found = nearest_in_time(spark.createDataFrame(rows, schema), spark.createDataFrame(others, schema), ["city"], minutes)
    expected = {}
    for city, at, uuid in rows:
        near = [(abs(t - at), t, u) for c, t, u in others if c == city and abs(t - at) <= dt.timedelta(minutes=minutes)]
        expected[uuid] = min(near)[2] if near else None
    assert {r.uuid: r.other and r.other.uuid for r in found.collect()} == expected
