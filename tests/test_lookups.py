"""Network lists, places and best-server validation on hand-worked rows."""

import json

import pytest

from pingframe.operators import networks, places
from pingframe.operators.validation import clean_cf_server_map, mark_valid_servers
from pingframe.schemas import GAZETTEER_CITY_COLUMNS
from tests.builders import ts

ASN_SCHEMA = "asn bigint, asn_name string, rank bigint, country_code string, country_name string"


def asns(spark, ranks, country="AU"):
    return spark.createDataFrame([(100 + i, f"net{i}", r, country, "Australia")
                                  for i, r in enumerate(ranks)], ASN_SCHEMA)


def countries(spark, codes):
    return spark.createDataFrame([(c,) for c in codes], "country_code string")


def terrestrial(top):
    return sorted(r.asn for r in top.where("list_kind = 'terrestrial'").collect())


def test_top_five_with_ties(spark):
    top = networks.top_asns(asns(spark, [1, 2, 3, 4, 5, 5, 7, None]), countries(spark, ["AU"]))
    assert terrestrial(top) == [100, 101, 102, 103, 104, 105]


def test_null_ranks_tie_last(spark):
    top = networks.top_asns(asns(spark, [1, None, None]), countries(spark, ["AU"]))
    assert terrestrial(top) == [100, 101, 102]


def test_empty_ingest_falls_back_to_focus(spark):
    top = networks.top_asns(asns(spark, [1, 2]), countries(spark, ["NZ"]))
    assert terrestrial(top) == []
    assert [r.asn for r in top.where("list_kind = 'ingest'").collect()] == [14593]


def test_focus_added_only_when_listed(spark):
    rows = [(14593, "sat", 9999, "AU", "Australia"), (1, "a", 1, "AU", "Australia")]
    top = networks.top_asns(spark.createDataFrame(rows, ASN_SCHEMA), countries(spark, ["AU"]))
    assert sorted(r.asn for r in top.where("list_kind = 'ingest'").collect()) == [1, 14593]


def test_asn_list_numeric_order(spark):
    top = spark.createDataFrame([("ingest", 10), ("ingest", 9), ("ingest", 100)],
                                "list_kind string, asn bigint")
    kinds = spark.createDataFrame([("ingest",), ("terrestrial",)], "list_kind string")
    out = {r.list_kind: r.asns for r in networks.asn_list(top, kinds).collect()}
    assert out == {"ingest": "9,10,100", "terrestrial": None}


def page(edges):
    return json.dumps({"data": {"asns": {"totalCount": len(edges), "edges": edges}}})


def test_flatten_pages_reads_text_and_number_asns(spark):
    body = page([{"node": {"asn": "64500", "asnName": "Net Ä", "rank": 3,
                           "country": {"iso": "DE", "name": "Germany"}}},
                 {"node": {"asn": 64501}},
                 {"node": {"asn": "AS1", "country": None}}])
    df = spark.createDataFrame([(0, body)], "page_offset bigint, body string")
    rows = networks.flatten_asn_pages(df).collect()
    assert [r.asn for r in rows] == [64500, 64501, None]
    assert rows[0].asn_name == "Net Ä" and rows[1].country_code is None


def test_flatten_pages_fails_without_asns(spark):
    df = spark.createDataFrame([(0, '{"data": {}}')], "page_offset bigint, body string")
    with pytest.raises(Exception):
        networks.flatten_asn_pages(df).collect()


def test_asn_table_rejects_duplicates_and_long_names(spark):
    rows = [(1, "a", 1, "AU", "x"), (1, "b", 2, "AU", "x"), (2, "n" * 513, 1, "AU", "x"),
            (None, "c", 1, "AU", "x"), (3, "ok", 1, "AU", "x")]
    accepted, rejected = networks.conform_asn_table(spark.createDataFrame(rows, ASN_SCHEMA))
    assert [r.asn for r in accepted.collect()] == [3]
    reasons = sorted(tuple(r.reasons) for r in rejected.collect())
    assert reasons == [("duplicate_key:asn",), ("duplicate_key:asn",), ("null:asn",),
                       ("too_long:asn_name",)]


def gazetteer(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(GAZETTEER_CITY_COLUMNS, "")
        base.update(r)
        full.append(tuple(base[c] for c in GAZETTEER_CITY_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in GAZETTEER_CITY_COLUMNS))


REGIONS_SCHEMA = "admin1_full_code string, admin1_name string, admin1_ascii string, geonameid string"


def city_table(spark):
    cities = gazetteer(spark, [
        {"geonameid": "1", "name": "Zürich", "asciiname": "Zurich", "alternatenames": "Zurigo",
         "country_code": "CH", "admin1_code": "ZZ"},
        {"geonameid": "2", "name": "Springfield", "asciiname": "Springfield",
         "country_code": "US", "admin1_code": "IL"},
        {"geonameid": "3", "name": "Springfield", "asciiname": "Springfield",
         "country_code": "US", "admin1_code": "MO"},
    ])
    regions = spark.createDataFrame([("US.IL", "Illinois", "Illinois", "10"),
                                     ("US.MO", "Missouri", "Missouri", "11")], REGIONS_SCHEMA)
    table, _ = places.build_cities(cities, regions)
    return table


def test_client_city_standardization(spark):
    index = places.alias_index(city_table(spark))
    tests = spark.createDataFrame([
        ("Zurigo", "ZH", "CH"), ("zurigo", "ZH", "CH"), ("Zurigo", "X", "IT"),
        ("Springfield", "Missouri", "US"), (None, "R", "CH"), ("", "R", "CH"),
    ], "client_city string, client_region string, client_country_code string")
    out = places.standardize_place(tests, index, "client_city", "client_country_code",
                                   "client_region", "matched").collect()
    assert [(r.client_city, r.client_region, r.matched) for r in out] == [
        ("Zurich", None, True), ("zurigo", "ZH", False), ("Zurigo", "X", False),
        ("Springfield", "Illinois", True), (None, "R", False), ("", "R", False)]


def test_alternate_names_split(spark):
    df = gazetteer(spark, [{"geonameid": "1", "alternatenames": "a,b"},
                           {"geonameid": "2", "alternatenames": "a,b,c,d,e"},
                           {"geonameid": "3", "alternatenames": ""}])
    got = [tuple(r)[1:] for r in places.alternate_names(df).orderBy("geonameid").collect()]
    assert got == [("a", "b", None, None), ("a", "b", "c", "d"), (None, None, None, None)]


def test_dedup_cities_keeps_lowest_numeric_id(spark):
    df = gazetteer(spark, [
        {"geonameid": "10", "name": "A", "asciiname": "A", "country_code": "NL"},
        {"geonameid": "9", "name": "A", "asciiname": "A", "country_code": "NL"},
        {"geonameid": "8", "name": "B", "asciiname": "", "country_code": "NL"},
        {"geonameid": "7", "name": "C", "asciiname": "C", "country_code": ""},
    ])
    regions = spark.createDataFrame([], REGIONS_SCHEMA)
    assert [r.geonameid for r in places.dedup_cities(df, regions).collect()] == ["9"]


def test_cf_map_cleaning(spark):
    snap = spark.createDataFrame([
        ("terrestrial", "LA", "US", "LAX", "1", "2024"), ("terrestrial", "LA", "USA", "LAX", "1", "2024"),
        ("terrestrial", "LA", "US", None, "1", "2024"), ("terrestrial", "LA", "US", "LAX", "1", "2024"),
    ], "cohort string, clientCity string, clientCountry string, serverPoP string, "
       "month string, year string")
    assert clean_cf_server_map(snap).count() == 1


VALIDATION_CASES = [
    ("Delft", "NL", "AMS", 100, "2024-01-10", True),
    ("Delft", "NL", "DUS", 100, "2024-01-10", False),
    ("Breda", "NL", "DUS", 100, "2024-01-10", True),
    ("Breda", "NL", "LHR", 100, "2024-01-10", False),
    (None, "NL", "AMS", 100, "2024-01-10", True),
    ("Lyon", "FR", "LHR", 100, "2024-01-10", True),
    ("Delft", "NL", "LHR", 100, "2024-02-10", True),
    ("Delft", "NL", "LHR", 14593, "2024-01-10", True),
    ("Delft", "NL", None, 100, "2024-01-10", False),
]


def test_validation_outcomes(spark):
    server_map = spark.createDataFrame([
        ("terrestrial", "Delft", "NL", "AMS", 1, 2024), ("terrestrial", "Venlo", "NL", "DUS", 1, 2024),
    ], "cohort string, client_city string, client_country_code string, "
       "server_airport_code string, month int, year int")
    tests = spark.createDataFrame(
        [(i, c, cc, s, a, ts(d + " 12:00:00")) for i, (c, cc, s, a, d, _) in
         enumerate(VALIDATION_CASES)],
        "id int, client_city string, client_country_code string, server_airport_code string, "
        "asn int, test_time timestamp")
    out = mark_valid_servers(tests, server_map, ["server_airport_code"]).orderBy("id").collect()
    assert [r.server_valid for r in out] == [case[-1] for case in VALIDATION_CASES]
