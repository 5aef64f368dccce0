"""Column expressions used across the jobs; all run inside Spark's codegen."""

from pingframe.functions.arrays import element_count, last_element, lower_median
from pingframe.functions.calendar import (
    calendar_periods, day_sequence, month_bounds, month_index, utc_day, utc_month, utc_year)
from pingframe.functions.text import (
    alternate_name, blank_to_null, nullify_blank, split_admin_code)
from pingframe.functions.units import (
    latency_from_micros, micros_to_millis, nan_to_null, round_half_up, round_to_int)

__all__ = [
    "calendar_periods", "element_count", "last_element", "lower_median", "day_sequence", "month_bounds",
    "month_index", "utc_day", "utc_month", "utc_year", "alternate_name", "blank_to_null",
    "nullify_blank", "split_admin_code", "latency_from_micros", "micros_to_millis",
    "nan_to_null", "round_half_up", "round_to_int"]
