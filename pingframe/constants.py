"""Fixed values of the measurement domain."""

# The satellite network studied against terrestrial providers.
STARLINK_ASN = 14593

# How many best-ranked networks of each country are studied.
TOP_ASNS_PER_COUNTRY = 5

# Latency percentile that defines a city's best servers.
BEST_SERVER_PERCENTILE = 0.01

# Source labels stored in the fact table.
NDT_SOURCE = "NDT7"
CF_SOURCE = "Cloudflare AIM"

# Cohort labels.
STARLINK = "starlink"
TERRESTRIAL = "terrestrial"

# Largest absolute value a NUMERIC(10,5) column holds is below this.
DECIMAL_LIMIT = 100000

# Stored numeric type of rates, throughputs and jitters.
METRIC_PRECISION = 10
METRIC_SCALE = 5
