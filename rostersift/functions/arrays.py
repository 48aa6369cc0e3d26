"""Prefix scan and binary search over array columns, to keep per-row cost near linear."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, even if ``func`` uses it for many elements.

    A separate column is not enough, because the optimizer may inline its expression into a lambda.
    """
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            prev_index = index - _power_of_two(exponent)
            return F.when(prev_index < 0, value).otherwise(
                combine(F.get(acc, prev_index), value)
            )

        return F.transform(acc, combine_with_previous)

    return bind_once(
        values, lambda initial: F.aggregate(_bit_positions(initial), initial, scan_step)
    )


def count_below(structs: Column, field: str, limit: Column) -> Column:
    """Count structs with ``field`` below ``limit`` by binary search. Input must be sorted by ``field``."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + _power_of_two(exponent)
        return F.when(
            F.get(structs, candidate - 1)[field] < limit, candidate
        ).otherwise(count)

    return F.aggregate(F.reverse(_bit_positions(structs)), F.lit(0), search_step)


def _bit_positions(array: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)
