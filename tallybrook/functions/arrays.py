"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_with_next(items: Column | str) -> Column:
    """Pair each element with the next one; the last element is paired with null."""
    return F.arrays_zip(items, F.slice(items, 2, F.array_size(items)))


def median(values: Column | str) -> Column:
    """Return the median of an array's non-null values, or null if there are none."""
    sorted_values = F.sort_array(F.array_compact(values))
    size = F.array_size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
