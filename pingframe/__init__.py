"""pingframe: Spark jobs for internet speed-test measurements.

Flattens two nested measurement feeds into one schema, picks the networks to
study, finds each city's best servers per month, validates and standardizes
tests, and maintains a deduplicated fact table on which satellite and
terrestrial providers can be compared.
"""

__version__ = "0.1.0"
