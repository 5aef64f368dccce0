"""Declared schemas of the landed inputs and the stored tables."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType)

from pingframe.constants import METRIC_PRECISION, METRIC_SCALE

METRIC = DecimalType(METRIC_PRECISION, METRIC_SCALE)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_TCP_SAMPLES = ArrayType(_struct(("TCPInfo", _struct(("RTT", LongType()), ("RTTVar", LongType())))))

# First feed (NDT): one row per test; round-trip samples in microseconds.
NDT_RAW = _struct(
    ("date", DateType()),
    ("a", _struct(("UUID", StringType()), ("TestTime", TimestampType()),
                  ("MeanThroughputMbps", DoubleType()), ("LossRate", DoubleType()))),
    ("client", _struct(
        ("Geo", _struct(("City", StringType()), ("Region", StringType()),
                        ("CountryCode", StringType()))),
        ("Network", _struct(("ASNumber", LongType()))))),
    ("server", _struct(("Geo", _struct(("City", StringType()), ("CountryCode", StringType()))))),
    ("raw", _struct(("Download", _struct(("ServerMeasurements", _TCP_SAMPLES))),
                    ("Upload", _struct(("ServerMeasurements", _TCP_SAMPLES))))),
)

# Second feed (CF): throughput samples in bit/s, latency and jitter in ms.
CF_RAW = _struct(
    ("date", DateType()),
    ("measurementUUID", StringType()),
    ("measurementTime", TimestampType()),
    ("clientCity", StringType()),
    ("clientRegion", StringType()),
    ("clientCountry", StringType()),
    ("clientASN", LongType()),
    ("serverPoP", StringType()),
    ("packetLoss", _struct(("lossRatio", DoubleType()))),
    ("download", _struct(("bps", ArrayType(DoubleType())))),
    ("upload", _struct(("bps", ArrayType(DoubleType())))),
    ("loadedLatencyMs", _struct(("download", ArrayType(DoubleType())),
                                ("upload", ArrayType(DoubleType())))),
    ("loadedJitterMs", _struct(("download", DoubleType()), ("upload", DoubleType()))),
)

# Gazetteer files: headerless, tab-separated, every column text.
GAZETTEER_CITY_COLUMNS = [
    "geonameid", "name", "asciiname", "alternatenames", "latitude", "longitude",
    "feature_class", "feature_code", "country_code", "cc2", "admin1_code",
    "admin2_code", "admin3_code", "admin4_code", "population", "elevation", "dem",
    "timezone", "modification_date"]
GAZETTEER_CITIES = _struct(*[(c, StringType()) for c in GAZETTEER_CITY_COLUMNS])

GAZETTEER_REGION_COLUMNS = ["admin1_full_code", "admin1_name", "admin1_ascii", "geonameid"]
GAZETTEER_REGIONS = _struct(*[(c, StringType()) for c in GAZETTEER_REGION_COLUMNS])

# Airport seed: a headed CSV; only these columns are used.
AIRPORT_SEED_COLUMNS = ["id", "ident", "type", "name", "iso_country", "iso_region",
                        "municipality", "gps_code", "iata_code"]

# One landed network-ranking page.
_ASN_NODE = _struct(
    ("asn", StringType()),
    ("asnName", StringType()),
    ("rank", LongType()),
    ("country", _struct(("iso", StringType()), ("name", StringType()))))
ASN_PAGE = _struct(("data", _struct(("asns", _struct(
    ("totalCount", LongType()),
    ("pageInfo", _struct(("first", LongType()), ("hasNextPage", BooleanType()))),
    ("edges", ArrayType(_struct(("node", _ASN_NODE)))))))))

# Stored tables.
AS_STATISTICS = _struct(("asn", LongType()), ("asn_name", StringType()), ("rank", LongType()),
                        ("country_code", StringType()), ("country_name", StringType()))
CITIES = _struct(*[(c, StringType()) for c in
                   ["name", "asciiname", "name1", "name2", "name3", "name4", "region",
                    "country_code"]])
AIRPORTS = _struct(("airport_code", StringType()), ("country_code", StringType()),
                   ("airport_city", StringType()))
COUNTRIES = _struct(("country_code", StringType()))
LEDGER = _struct(("processed_date", DateType()))

FACT_COLUMNS = [
    "uuid", "test_time", "client_city", "client_region", "client_country_code",
    "server_city", "server_country_code", "asn", "data_source", "packet_loss_rate",
    "download_throughput_mbps", "download_latency_ms", "download_jitter_ms",
    "upload_throughput_mbps", "upload_latency_ms", "upload_jitter_ms"]

FACTS = _struct(
    ("uuid", StringType()), ("test_time", TimestampType()), ("client_city", StringType()),
    ("client_region", StringType()), ("client_country_code", StringType()),
    ("server_city", StringType()), ("server_country_code", StringType()),
    ("asn", IntegerType()), ("data_source", StringType()), ("packet_loss_rate", METRIC),
    ("download_throughput_mbps", METRIC), ("download_latency_ms", IntegerType()),
    ("download_jitter_ms", METRIC), ("upload_throughput_mbps", METRIC),
    ("upload_latency_ms", IntegerType()), ("upload_jitter_ms", METRIC))

# Measurement columns shared by both flattened feeds, in stored order.
METRIC_COLUMNS = [
    "packet_loss_rate", "download_throughput_mbps", "download_latency_ms",
    "download_jitter_ms", "upload_throughput_mbps", "upload_latency_ms", "upload_jitter_ms"]
DECIMAL_METRICS = [c for c in METRIC_COLUMNS if not c.endswith("_latency_ms")]

# Flattened first feed (one row per landed test), in output order.
NDT_FLAT_COLUMNS = [
    "uuid", "test_time", "client_city", "client_region", "client_country_code",
    "server_city", "server_country_code", "asn", *METRIC_COLUMNS, "date"]

# Flattened second feed: the point of presence stands where the server is.
CF_FLAT_COLUMNS = [
    "uuid", "test_time", "client_city", "client_region", "client_country_code",
    "server_airport_code", "asn", *METRIC_COLUMNS, "date"]

# Both feeds stacked: the first feed's columns, then the point of presence.
FEED_FLAT_COLUMNS = ["feed", *NDT_FLAT_COLUMNS, "server_airport_code"]

# Unified rows: fact columns plus the landing day they came from.
UNIFIED_COLUMNS = [*FACT_COLUMNS, "source_date"]

NDT_MAP_COLUMNS = ["cohort", "client_city", "client_country_code", "server_city",
                   "server_country_code", "month", "year"]
CF_MAP_COLUMNS = ["cohort", "client_city", "client_country_code", "server_airport_code",
                  "month", "year"]
