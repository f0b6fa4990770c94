"""Sort keys expressed as plain values that sort in ascending order.

Unlike desc() and asc_nulls_last(), they can be packed into a struct and then compared, sampled or aggregated.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def descending_int_key(column: Column | str) -> Column:
    """Return a sort key that orders integers from largest to smallest."""
    return F.bitwise_not(column)


def descending_time_key(column: Column | str) -> Column:
    """Return a sort key that orders timestamps from newest to oldest."""
    return descending_int_key(F.unix_micros(column))


def nulls_last(column: str) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [F.isnull(column), F.col(column)]


def count_leading(
    sorted_array: Column, max_size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements that satisfy `predicate` using binary search.

    The array must have at most `max_size` elements, with all matching elements first.
    """
    return F.aggregate(
        F.lit([2**power for power in reversed(range(max(max_size, 1).bit_length()))]),
        F.lit(0),
        lambda acc, step: F.when(
            predicate(F.get(sorted_array, acc + step - 1)), acc + step
        ).otherwise(acc),
    )
