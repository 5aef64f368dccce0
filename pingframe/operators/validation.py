"""Best-server maps and the check that a test ran against a listed server.

A test is compared with the map of its own cohort for the UTC month of its
test time. If the map lists the client's (city, country), the server must be
listed for that city; otherwise, if the map lists the country (this covers a
NULL city), the server must be listed for some city of that country;
otherwise the test is kept. A month or cohort without a map filters nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingframe.functions import utc_month, utc_year
from pingframe.operators.common import cohort_of, filled, lookup
from pingframe.operators.constraints import Check, split_by_checks

MAP_PERIOD = ["cohort", "year", "month"]


def clean_ndt_server_map(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A first-feed best-server snapshot in the stored map shape.

    Columns after the cohort bind by position. Rows with a NULL or unparsable
    field, a country code over 2 characters or a city over 255 are set aside.
    """
    c = snapshot.columns
    typed = snapshot.select(
        F.col(c[0]).alias("cohort"),
        F.col(c[1]).alias("client_city"), F.col(c[2]).alias("client_country_code"),
        F.col(c[3]).alias("server_city"), F.col(c[4]).alias("server_country_code"),
        F.col(c[5]).try_cast("int").alias("month"), F.col(c[6]).try_cast("int").alias("year"),
        F.col(c[5]).alias("_month_text"), F.col(c[6]).alias("_year_text"))
    checks = [
        *[Check.not_null(x) for x in ["client_city", "client_country_code", "server_city",
                                      "server_country_code", "month", "year"]],
        Check.parses("month", "_month_text"), Check.parses("year", "_year_text"),
        Check.max_length("client_country_code", 2), Check.max_length("server_country_code", 2),
        Check.max_length("client_city", 255), Check.max_length("server_city", 255)]
    accepted, rejected = split_by_checks(typed, checks)
    cols = ["cohort", "client_city", "client_country_code", "server_city",
            "server_country_code", "month", "year"]
    return accepted.select(*cols).distinct(), rejected.drop("_month_text", "_year_text")


def clean_cf_server_map(snapshot: DataFrame) -> DataFrame:
    """A second-feed best-server snapshot in the stored map shape: rows with a
    2-character country, a 3-character code, a city and a parsable period."""
    renamed = snapshot.withColumnsRenamed({
        "clientCity": "client_city", "clientCountry": "client_country_code",
        "serverPoP": "server_airport_code"})
    typed = renamed.select(
        "cohort", "client_city", "client_country_code", "server_airport_code",
        F.col("month").try_cast("int").alias("month"),
        F.col("year").try_cast("int").alias("year"))
    kept = typed.where(
        (F.char_length("client_country_code") == 2)
        & (F.char_length("server_airport_code") == 3)
        & F.col("client_city").isNotNull()
        & F.col("month").isNotNull() & F.col("year").isNotNull())
    return kept.distinct()


def server_sets(server_map: DataFrame, server_cols: list[str]) -> tuple[DataFrame, ...]:
    """The map as four lookups: listed (period, city, country), listed
    (period, city, country, server), listed (period, country) and listed
    (period, country, server).

    Each test then meets them through hash joins, one probe per lookup, rather
    than scanning a country's whole server list. All four are bounded by the
    map itself and broadcast when proven small.
    """
    period = MAP_PERIOD
    city = ["client_city", "client_country_code"]
    country = ["client_country_code"]

    def keyed(cols: list[str], tag: str) -> DataFrame:
        renamed = {c: f"_{tag}_{c}" for c in cols}
        return lookup(server_map.select(*cols).distinct().withColumnsRenamed(renamed)
                      .withColumn(f"_{tag}", F.lit(True)))

    return (keyed([*period, *city], "city"), keyed([*period, *city, *server_cols], "city_server"),
            keyed([*period, *country], "country"),
            keyed([*period, *country, *server_cols], "country_server"))


def mark_valid_servers(tests: DataFrame, server_map: DataFrame | tuple[DataFrame, ...],
                       server_cols: list[str], flag: str = "server_valid") -> DataFrame:
    """Add boolean `flag`: whether each test passes its month's map.

    `server_map` is the map itself or its `server_sets`. A NULL server or city
    matches nothing, so such tests fall to the country rule or fail it.
    """
    sets = server_map if isinstance(server_map, tuple) else server_sets(server_map, server_cols)
    t = tests.withColumns({
        "cohort_": cohort_of(F.col("asn")),
        "year_": utc_year(F.col("test_time")),
        "month_": utc_month(F.col("test_time")),
    })
    own = {"cohort": "cohort_", "year": "year_", "month": "month_"}
    shapes = [
        ("city", [*MAP_PERIOD, "client_city", "client_country_code"]),
        ("city_server", [*MAP_PERIOD, "client_city", "client_country_code", *server_cols]),
        ("country", [*MAP_PERIOD, "client_country_code"]),
        ("country_server", [*MAP_PERIOD, "client_country_code", *server_cols]),
    ]
    for (tag, cols), table in zip(shapes, sets):
        cond = None
        for c in cols:
            term = F.col(own.get(c, c)) == F.col(f"_{tag}_{c}")
            cond = term if cond is None else cond & term
        t = t.join(table, cond, "left")
    hit = {tag: F.coalesce(F.col(f"_{tag}"), F.lit(False)) for tag, _ in shapes}
    valid = (F.when(hit["city"], hit["city_server"])
             .when(hit["country"], hit["country_server"])
             .otherwise(F.lit(True)))
    return t.withColumn(flag, valid).select(*tests.columns, flag)


def map_coverage(tests: DataFrame, server_map: DataFrame) -> DataFrame:
    """Tests with their cohort, UTC year and month, and `coverage`: 'city' when
    the month's map lists their client city, 'country' when it lists only the
    country, 'none' otherwise."""
    period = [*MAP_PERIOD, "client_country_code"]
    cities = lookup(server_map.select(*period, "client_city").distinct()
                    .withColumn("_city_listed", F.lit(True)))
    countries = lookup(server_map.select(*period).distinct()
                       .withColumn("_country_listed", F.lit(True)))
    t = tests.withColumns({"cohort": cohort_of(F.col("asn")),
                           "year": utc_year(F.col("test_time")),
                           "month": utc_month(F.col("test_time"))})
    t = t.join(cities, [*period, "client_city"], "left").join(countries, period, "left")
    coverage = (F.when(F.col("_city_listed"), F.lit("city"))
                .when(F.col("_country_listed"), F.lit("country")).otherwise(F.lit("none")))
    return t.withColumn("coverage", coverage).drop("_city_listed", "_country_listed")


def validate_servers(tests: DataFrame, server_map: DataFrame | tuple[DataFrame, ...],
                     server_cols: list[str]) -> DataFrame:
    """Tests that pass their month's best-server map, unchanged."""
    return (mark_valid_servers(tests, server_map, server_cols, "_valid")
            .where(F.col("_valid")).drop("_valid"))


def non_blank(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & filled(F.col(c))
    return cond
