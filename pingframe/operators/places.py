"""Place names: the city table built from the gazetteer, airports, and the
alias index that makes city spellings canonical.

Matching a test's city against any of a city's names is an OR over six
columns; as a join that would hash on country alone and compare every city
of it. Instead the names are exploded once into an alias index with one row
per (country, alias), so standardizing is a plain equi-join that can never
multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pingframe.functions import alternate_name, nullify_blank, split_admin_code
from pingframe.operators.common import filled, lookup
from pingframe.operators.constraints import Check, split_by_checks

ALTERNATE_NAMES = 4
# Alias columns in order of preference when several cities share a spelling.
ALIAS_COLUMNS = ["name", "asciiname", "name1", "name2", "name3", "name4"]
# Server cities are matched without the ASCII name.
SERVER_ALIAS_COLUMNS = ["name", "name1", "name2", "name3", "name4"]


def alternate_names(cities: DataFrame) -> DataFrame:
    """geonameid and the first four comma-separated alternate names."""
    return cities.select(
        "geonameid",
        *[alternate_name(F.col("alternatenames"), i).alias(f"name{i + 1}")
          for i in range(ALTERNATE_NAMES)])


def city_regions(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Each gazetteer city with the ASCII name of its first-level region.

    A region matches when its code 'CC.NN', split at the first dot, equals
    (country_code, admin1_code). The region list (the world's first-level
    divisions, a few thousand rows) is broadcast once its size is checked.
    """
    country, region = split_admin_code(F.col("admin1_full_code"))
    keyed = lookup(regions.select(country.alias("_cc"), region.alias("_a1"),
                                  F.col("admin1_ascii").alias("region")))
    return cities.join(
        keyed,
        (F.col("country_code") == F.col("_cc")) & (F.col("admin1_code") == F.col("_a1")),
        "left").drop("_cc", "_a1")


def dedup_cities(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Usable cities, one per (name, asciiname, region, country_code).

    Rows without an ASCII name or country are dropped; among equal rows (NULL
    region equal to NULL) the lowest numeric geonameid is kept.
    """
    with_names = city_regions(cities, regions).select(
        "geonameid", "name", "asciiname", "region", "country_code",
        *[alternate_name(F.col("alternatenames"), i).alias(f"name{i + 1}")
          for i in range(ALTERNATE_NAMES)])
    usable = with_names.where(filled(F.col("asciiname")) & filled(F.col("country_code")))
    keys = ["name", "asciiname", "region", "country_code"]
    number = F.col("geonameid").try_cast("bigint")
    best = F.min(F.struct(
        number.isNull().alias("_unnumbered"), number.alias("_id"), F.col("geonameid"),
        *[F.col(f"name{i + 1}") for i in range(ALTERNATE_NAMES)])).alias("_m")
    return usable.groupBy(*keys).agg(best).select(
        F.col("_m.geonameid").alias("geonameid"), "name", "asciiname",
        *[F.col(f"_m.name{i + 1}").alias(f"name{i + 1}") for i in range(ALTERNATE_NAMES)],
        "region", "country_code")


CITY_CHECKS = [
    Check.not_null("name"), Check.not_null("asciiname"), Check.not_null("country_code"),
    Check.max_length("name", 200), Check.max_length("asciiname", 200),
    Check.max_length("country_code", 2),
]

CITY_TABLE_COLUMNS = ["name", "asciiname", "name1", "name2", "name3", "name4", "region",
                      "country_code"]


def build_cities(cities: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the eight-column city table, rejected rows with reasons)."""
    accepted, rejected = split_by_checks(dedup_cities(cities, regions), CITY_CHECKS)
    return accepted.select(*CITY_TABLE_COLUMNS), rejected


def alias_index(city_table: DataFrame, columns: list[str] = ALIAS_COLUMNS) -> DataFrame:
    """(country_code, alias, asciiname, region): one row per country and alias.

    Blank aliases are dropped. When several cities offer the same alias, the
    one offering it in the earliest alias column wins, then the lowest ASCII
    name, then the lowest region with NULL last.
    """
    offered = city_table.select(
        "country_code", "asciiname", "region",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pref"), F.col(c).alias("alias"))
                            for i, c in enumerate(columns)])).alias("o"))
    offered = offered.select("country_code", "asciiname", "region", "o.pref", "o.alias")
    offered = offered.where(filled(F.col("alias")))
    w = Window.partitionBy("country_code", "alias").orderBy(
        F.col("pref").asc(), F.col("asciiname").asc_nulls_last(),
        F.col("region").asc_nulls_last())
    return (offered.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select("country_code", "alias", "asciiname", "region"))


def standardize_place(df: DataFrame, index: DataFrame, city_col: str, country_col: str,
                      region_col: str | None = None,
                      matched_col: str | None = None) -> DataFrame:
    """Replace `city_col` by the matching city's ASCII name (and `region_col` by
    its region, even when that is NULL). Unmatched rows are unchanged; the
    index has one row per key, so the row count is kept.

    Matching is exact within the same country; NULL and '' never match.
    """
    idx = index.select(F.col("country_code").alias("_ix_cc"), F.col("alias").alias("_ix_alias"),
                       F.col("asciiname").alias("_ix_ascii"), F.col("region").alias("_ix_region"),
                       F.lit(True).alias("_ix_hit"))
    joined = df.join(idx, (F.col(country_col) == F.col("_ix_cc"))
                     & (F.col(city_col) == F.col("_ix_alias")), "left")
    hit = F.col("_ix_hit").isNotNull()
    out = joined.withColumn(city_col, F.when(hit, F.col("_ix_ascii")).otherwise(F.col(city_col)))
    if region_col:
        out = out.withColumn(region_col,
                             F.when(hit, F.col("_ix_region")).otherwise(F.col(region_col)))
    if matched_col:
        out = out.withColumn(matched_col, hit)
    return out.select(*df.columns, *([matched_col] if matched_col else []))


def clean_airports(airports: DataFrame) -> DataFrame:
    """Airports with a code, under the table's column names."""
    return airports.where(filled(F.col("iata_code"))).select(
        F.col("iata_code").alias("airport_code"),
        F.col("iso_country").alias("country_code"),
        nullify_blank(F.col("municipality")).alias("airport_city"))


AIRPORT_CHECKS = [
    Check.not_null("airport_code"), Check.not_null("country_code"),
    Check.max_length("country_code", 2), Check.max_length("airport_code", 3),
    Check.max_length("airport_city", 255), Check.unique_key(["airport_code"]),
]


def conform_airports(airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_checks(airports, AIRPORT_CHECKS)
