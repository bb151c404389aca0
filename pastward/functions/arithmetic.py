"""Exact integer arithmetic and binary search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    expr,
    length,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divides integers, rounding toward negative infinity, without casting to double."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def shift_right(value: Column | str, num_bits: Column | str) -> Column:
    return call_function("shiftright", as_column(value), as_column(num_bits))


def bit_positions(value: Column | str) -> Column:
    """Returns the array 0, 1, ... up to the position of the highest set bit of a positive integer."""
    return sequence(lit(0), length(F.bin(value)) - 1)


def count_at_or_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Counts the elements <= `value` in an ascending array of length `size`, using binary search."""
    if size == 0:
        return lit(0)
    steps = expr(
        f"array({', '.join(str(1 << bit) for bit in reversed(range(size.bit_length())))})"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)
