"""Which networks to study: ASN ranking pages, Starlink countries, top ASNs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingframe.constants import STARLINK, STARLINK_ASN, TERRESTRIAL, TOP_ASNS_PER_COUNTRY
from pingframe.operators.common import cohort_of, rank_nulls_last
from pingframe.operators.constraints import Check, split_by_checks
from pingframe.schemas import ASN_PAGE
from pingframe.sources.feeds import between_days, between_times

INGEST = "ingest"
LIST_KINDS = (INGEST, TERRESTRIAL)


def flatten_asn_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """One row per network record of landed ranking pages (JSON text).

    The asn arrives as text or number and is kept when it reads as a whole
    number. A page without `data.asns` (or unreadable) fails the job.
    """
    parsed = pages.select(F.from_json(F.col(body), ASN_PAGE).alias("p"))
    checked = parsed.where(F.assert_true(
        F.col("p.data.asns").isNotNull(),
        F.lit("a network ranking page has no data.asns")).isNull())
    nodes = checked.select(F.explode("p.data.asns.edges").alias("e")).select("e.node.*")
    asn_text = F.trim(F.col("asn"))
    return nodes.select(
        F.when(asn_text.rlike(r"^[+-]?[0-9]+$"), asn_text.try_cast("bigint")).alias("asn"),
        F.col("asnName").alias("asn_name"),
        F.col("rank"),
        F.col("country.iso").alias("country_code"),
        F.col("country.name").alias("country_name"))


ASN_TABLE_CHECKS = [
    Check.not_null("asn"),
    Check.max_length("asn_name", 512),
    Check.max_length("country_code", 512),
    Check.max_length("country_name", 512),
    Check.unique_key(["asn"]),
]


def conform_asn_table(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected-with-reasons) rows of the network statistics table."""
    return split_by_checks(flat, ASN_TABLE_CHECKS)


def asn_country_rank(asns: DataFrame) -> DataFrame:
    """Each network's rank within its country name by global rank.

    Ties share a rank; NULL ranks sort last and tie; NULL country names form
    one group.
    """
    return asns.select(
        "asn", "country_name", "rank",
        rank_nulls_last(["country_name"], "rank").alias("rank_within_country"))


def starlink_countries(ndt: DataFrame, cf: DataFrame, first: dt.date | None = None,
                       last: dt.date | None = None,
                       include_last_day: bool = False) -> DataFrame:
    """Distinct client countries with a satellite-network test in either feed.

    The first feed is bounded by landing day, the second by measurement time
    (to the bare end day unless `include_last_day`). No quality filter.
    """
    a = (between_days(ndt, first, last)
         .where(F.col("client.Network.ASNumber") == F.lit(STARLINK_ASN))
         .select(F.col("client.Geo.CountryCode").alias("country_code")))
    b = (between_times(cf, "measurementTime", first, last, include_last_day)
         .where(F.col("clientASN") == F.lit(STARLINK_ASN))
         .select(F.col("clientCountry").alias("country_code")))
    return a.unionByName(b).where(F.col("country_code").isNotNull()).distinct()


COUNTRY_CHECKS = [Check.not_null("country_code"), Check.max_length("country_code", 2)]


def conform_countries(countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_checks(countries, COUNTRY_CHECKS)


def top_asns(asns: DataFrame, countries: DataFrame,
             top_n: int = TOP_ASNS_PER_COUNTRY, focus_asn: int = STARLINK_ASN) -> DataFrame:
    """The two network lists: (list_kind, asn).

    'terrestrial': networks whose country code is listed and whose rank within
    their country name is at most `top_n` (ties may give more). 'ingest': the
    same plus the focus network when it is itself in the table under a listed
    country; when that is empty, the focus network alone.
    """
    ranked = asns.select("asn", "country_code",
                         rank_nulls_last(["country_name"], "rank").alias("_r"))
    listed = ranked.join(countries.select("country_code").distinct(), "country_code",
                         "left_semi")
    terrestrial = listed.where(F.col("_r") <= top_n).select("asn").distinct()
    focus = listed.where(F.col("asn") == F.lit(focus_asn)).select("asn")
    ingest = terrestrial.unionByName(focus).distinct()
    fallback = (ingest.groupBy().count().where(F.col("count") == 0)
                .select(F.lit(focus_asn).cast("bigint").alias("asn")))
    ingest = ingest.unionByName(fallback)
    return (terrestrial.select(F.lit(TERRESTRIAL).alias("list_kind"), "asn")
            .unionByName(ingest.select(F.lit(INGEST).alias("list_kind"), "asn")))


def asn_list(top: DataFrame, kinds: DataFrame) -> DataFrame:
    """Each list as one comma-separated string in ascending numeric order.

    `kinds` holds the list kinds to report (one column `list_kind`); an empty
    list gives NULL.
    """
    joined = top.groupBy("list_kind").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("asn")),
                                 lambda x: x.cast("string")), ",").alias("asns"))
    return kinds.join(joined, "list_kind", "left").select("list_kind", "asns")


def ingest_asns(top: DataFrame) -> DataFrame:
    """The networks whose tests are loaded."""
    return top.where(F.col("list_kind") == F.lit(INGEST)).select("asn").distinct()


def cohort_asns(top: DataFrame, focus_asn: int = STARLINK_ASN) -> DataFrame:
    """(asn, cohort) pairs feeding best-server selection.

    Terrestrial maps come from the terrestrial list, satellite maps from the
    focus network alone; a network on both lists feeds both.
    """
    terrestrial = (top.where(F.col("list_kind") == F.lit(TERRESTRIAL))
                   .select("asn", F.lit(TERRESTRIAL).alias("cohort")))
    focus = (top.sparkSession.range(1)
             .select(F.lit(focus_asn).cast("bigint").alias("asn"),
                     F.lit(STARLINK).alias("cohort")))
    return terrestrial.unionByName(focus).distinct()


def restrict_to_asns(df: DataFrame, asn_col: str, asns: DataFrame) -> DataFrame:
    """Rows whose network is in `asns` (a small lookup with column `asn`)."""
    return df.join(asns.withColumnRenamed("asn", "_asn"),
                   F.col(asn_col) == F.col("_asn"), "left_semi")


def label_cohort(df: DataFrame, asn_col: str) -> DataFrame:
    return df.withColumn("cohort", cohort_of(F.col(asn_col)))
