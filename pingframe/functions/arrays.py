"""Array expressions over the feeds' sample arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_element(arr: Column) -> Column:
    """The final element of an array; NULL for a NULL or empty array.

    Only the last element is read: a NULL field there stays NULL, with no
    search back to earlier samples.
    """
    return F.try_element_at(arr, F.lit(-1))


def element_count(arr: Column) -> Column:
    """Number of elements (NULL elements included); NULL for a NULL array."""
    return F.when(arr.isNotNull(), F.size(arr))


def lower_median(arr: Column) -> Column:
    """Discrete median of an array: the lower middle value for an even count.

    NULL elements are ignored; NULL when no element remains. Of the n sorted
    values this is the one at 1-based position floor((n + 1) / 2).
    `sort_array` sorts numbers natively; `array_sort` would call a comparator
    for every pair, which dominates the reading of a large feed.
    """
    values = F.array_compact(arr)
    return F.get(F.sort_array(values), F.floor((F.size(values) - F.lit(1)) / F.lit(2)).cast("int"))
