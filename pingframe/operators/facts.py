"""From flattened feed rows to fact rows: staging, standardizing, locating,
stacking, constraint checks and the choice of one new row per test id.

Each step either filters or, in its `mark_` form, only adds a flag, so a
daily audit can count what every step removed from the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingframe.constants import CF_SOURCE, NDT_SOURCE
from pingframe.functions import blank_to_null
from pingframe.operators.common import lookup, smallest_per_key
from pingframe.operators.constraints import Check, with_reasons
from pingframe.operators.networks import restrict_to_asns
from pingframe.operators.places import standardize_place
from pingframe.operators.validation import mark_valid_servers
from pingframe.schemas import (
    CF_FLAT_COLUMNS, DECIMAL_METRICS, FACT_COLUMNS, METRIC, NDT_FLAT_COLUMNS,
    UNIFIED_COLUMNS)

TEXT_LIMIT = 255

_COMMON_STAGE_CHECKS = [
    Check.not_null("uuid"), Check.not_null("test_time"),
    Check.not_null("client_country_code"), Check.not_null("asn"),
    Check.max_length("uuid", TEXT_LIMIT), Check.max_length("client_city", TEXT_LIMIT),
    Check.max_length("client_region", TEXT_LIMIT), Check.max_length("client_country_code", 2),
    *[Check.in_range(c) for c in DECIMAL_METRICS],
]

NDT_STAGE_CHECKS = [
    *_COMMON_STAGE_CHECKS,
    Check.not_null("server_country_code"), Check.not_null("packet_loss_rate"),
    Check.max_length("server_city", TEXT_LIMIT), Check.max_length("server_country_code", 2),
]

CF_STAGE_CHECKS = [
    *_COMMON_STAGE_CHECKS,
    Check.not_null("server_airport_code"), Check.max_length("server_airport_code", 3),
]

FACT_CHECKS = [
    *[Check.not_null(c) for c in ["uuid", "test_time", "client_country_code",
                                  "server_country_code", "asn", "data_source",
                                  "packet_loss_rate"]],
    *[Check.max_length(c, TEXT_LIMIT) for c in ["uuid", "client_city", "client_region",
                                                "server_city", "data_source"]],
    Check.max_length("client_country_code", 2), Check.max_length("server_country_code", 2),
    *[Check.in_range(c) for c in DECIMAL_METRICS],
]


def narrow_metrics(df: DataFrame) -> DataFrame:
    """Decimal metrics in their stored NUMERIC(10,5) type (NULL if they cannot fit)."""
    return df.withColumns({c: F.col(c).try_cast(METRIC) for c in DECIMAL_METRICS
                           if c in df.columns})


def mark_flat(flat: DataFrame, asns: DataFrame | None, columns: list[str],
              checks: list[Check]) -> DataFrame:
    """Flattened rows of the given networks, blanks to NULL, with the sorted
    `reasons` they break (empty when accepted)."""
    rows = blank_to_null(flat.select(*columns))
    if asns is not None:
        rows = restrict_to_asns(rows, "asn", asns)
    return with_reasons(rows, checks)


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in stored metric types, rejected rows with reasons)."""
    accepted = marked.where(F.size("reasons") == 0).drop("reasons")
    rejected = marked.where(F.size("reasons") > 0)
    return narrow_metrics(accepted), rejected


def conform_flat(flat: DataFrame, asns: DataFrame | None, columns: list[str],
                 checks: list[Check]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with stored metric types, rows set aside with reasons):
    blanks to NULL, restricted to the given networks, staging constraints."""
    return split_marked(mark_flat(flat, asns, columns, checks))


def dedup_staged(accepted: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (uuid, date): the copy with the smallest other columns."""
    order = [c for c in columns if c not in ("uuid", "date")]
    return smallest_per_key(accepted, ["uuid", "date"], order, keep=order).select(*columns)


def _stage(flat: DataFrame, asns: DataFrame | None, columns: list[str],
           checks: list[Check]) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = conform_flat(flat, asns, columns, checks)
    return dedup_staged(accepted, columns), rejected


def stage_ndt(flat: DataFrame, asns: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(one row per (uuid, date) of flattened first-feed rows of the given
    networks, rows set aside by the staging constraints)."""
    return _stage(flat, asns, NDT_FLAT_COLUMNS, NDT_STAGE_CHECKS)


def stage_cf(flat: DataFrame, asns: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """As stage_ndt for the second feed; a missing or blank PoP is set aside."""
    return _stage(flat, asns, CF_FLAT_COLUMNS, CF_STAGE_CHECKS)


def mark_located(cf: DataFrame, airports: DataFrame, flag: str = "pop_known") -> DataFrame:
    """Give second-feed rows the city and country of their PoP's airport.

    Adds `flag`; rows with an unknown code keep NULL server columns. Pass the
    airport table through `lookup` (as the jobs do) to broadcast it once its
    size is checked; one row per code keeps the row count.
    """
    a = airports.select(F.col("airport_code").alias("_code"),
                        F.col("airport_city").alias("server_city"),
                        F.col("country_code").alias("server_country_code"),
                        F.lit(True).alias(flag))
    located = cf.join(a, F.col("server_airport_code") == F.col("_code"), "left")
    return located.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_code")


def locate_servers(cf: DataFrame, airports: DataFrame) -> DataFrame:
    """Second-feed rows with server city and country; unknown codes drop out."""
    return mark_located(cf, airports, "_known").where(F.col("_known")).select(
        *NDT_FLAT_COLUMNS)


def ndt_standardized(staged: DataFrame, ndt_map: DataFrame, client_index: DataFrame,
                     server_index: DataFrame) -> DataFrame:
    """Validated first-feed rows with canonical client and server cities,
    carrying `server_valid` and `city_matched` flags (nothing is removed)."""
    marked = mark_valid_servers(staged, ndt_map, ["server_city", "server_country_code"])
    marked = standardize_place(marked, client_index, "client_city", "client_country_code",
                               "client_region", "city_matched")
    return standardize_place(marked, server_index, "server_city", "server_country_code")


def cf_standardized(staged: DataFrame, cf_map: DataFrame, client_index: DataFrame,
                    airports: DataFrame) -> DataFrame:
    """Validated second-feed rows with canonical client city and the server's
    place, carrying `server_valid`, `city_matched` and `pop_known` flags."""
    marked = mark_valid_servers(staged, cf_map, ["server_airport_code"])
    marked = standardize_place(marked, client_index, "client_city", "client_country_code",
                               "client_region", "city_matched")
    return mark_located(marked, airports)


def as_unified(df: DataFrame, source: str) -> DataFrame:
    """A feed's rows in the sixteen fact columns plus `source_date`."""
    return (df.withColumn("data_source", F.lit(source))
            .withColumn("source_date", F.col("date"))
            .select(*UNIFIED_COLUMNS))


def unify(ndt_marked: DataFrame, cf_marked: DataFrame) -> DataFrame:
    """Both feeds' surviving rows stacked and labelled by source."""
    ndt = ndt_marked.where(F.col("server_valid"))
    cf = cf_marked.where(F.col("server_valid") & F.col("pop_known"))
    return as_unified(ndt, NDT_SOURCE).unionByName(as_unified(cf, CF_SOURCE))


def check_facts(unified: DataFrame) -> DataFrame:
    """Unified rows with `accepted` and sorted `reasons`; metrics narrowed."""
    marked = with_reasons(unified, FACT_CHECKS)
    return narrow_metrics(marked).select(
        *UNIFIED_COLUMNS, (F.size("reasons") == 0).alias("accepted"), "reasons")


def source_rank():
    return F.when(F.col("data_source") == F.lit(NDT_SOURCE), F.lit(0)).otherwise(F.lit(1))


def without_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose test id is not stored yet.

    The stored ids are first reduced to those among the rows. The rows' ids are
    broadcast where they are few enough, as in a daily load, so that the stored
    history is scanned but never shuffled.
    """
    ids = lookup(rows.select("uuid").distinct())
    known = stored.select("uuid").join(ids, "uuid", "left_semi").distinct()
    return rows.join(known, "uuid", "left_anti")


def pick_new_facts(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per test id not yet stored.

    The newest landing day wins, then the first feed, then the smallest
    remaining columns with NULL lowest: the result of daily loads run newest
    day first, each appending only unseen ids. `accepted` is read twice, so
    pass checkpointed rows.
    """
    fresh = without_stored(accepted, stored)
    rest = [c for c in FACT_COLUMNS if c not in ("uuid", "data_source")]
    order = [F.datediff(F.lit("1970-01-01").cast("date"), F.col("source_date")),
             source_rank(), *rest]
    return smallest_per_key(fresh, ["uuid"], order, keep=[c for c in FACT_COLUMNS
                                                          if c != "uuid"]).select(*FACT_COLUMNS)
