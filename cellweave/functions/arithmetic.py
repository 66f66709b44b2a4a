"""Exact integer division and numeric helpers shared by several operators."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, isnotnull, lit, sqrt


def floor_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without floating-point precision loss."""
    return call_function("div", lit(dividend).cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(lit(dividend).cast("long") + divisor - 1, divisor)


def round_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding half up to the nearest integer."""
    return floor_div(2 * dividend + divisor, 2 * divisor)


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return isnotnull(value) & (F.abs(value) <= sys.float_info.max)


def squared(col_name: str) -> Column:
    """Square a column, casting to double first to avoid 64-bit integer overflow."""
    value = col(col_name).cast("double")
    return value * value


def sqrt_sum(squares: Column) -> Column:
    """Aggregate ``squares`` to the square root of their sum, or 0 for empty input."""
    return sqrt(coalesce(F.sum(squares), lit(0.0)))


def euclidean_norm(col_name: str) -> Column:
    """Aggregate a column to its Euclidean (L2) norm, or 0 for empty input."""
    return sqrt_sum(squared(col_name))
