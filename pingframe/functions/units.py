"""Unit conversion and rounding: half away from zero, as the stored table keeps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Working precision of converted metrics: wide enough that out-of-range values
# survive until the constraint check sets them aside.
WIDE_METRIC = DecimalType(38, 5)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(c.cast(DoubleType()), F.lit(None).cast(DoubleType()))


def round_half_up(c: Column, scale: int = 5) -> Column:
    """Round a double to `scale` places, half away from zero, as a decimal."""
    return F.round(nan_to_null(c), scale).try_cast(WIDE_METRIC)


def round_to_int(c: Column) -> Column:
    """Round a double to a whole number, half away from zero."""
    return F.round(nan_to_null(c), 0).try_cast("int")


def micros_to_millis(c: Column, scale: int = 5) -> Column:
    """Microseconds (integer) to milliseconds at `scale` places, exactly."""
    return F.round(c.cast(DecimalType(20, 0)) / F.lit(1000), scale).try_cast(WIDE_METRIC)


def latency_from_micros(c: Column) -> Column:
    """Microseconds (integer) to whole milliseconds, half away from zero."""
    return F.round(c.cast(DecimalType(20, 0)) / F.lit(1000), 0).try_cast("int")
