"""Formulas for the block grid used to tile the product of two n-by-n matrices.

The grid has ``g`` blocks along the rows of the left operand, ``g`` along the columns of the right
operand, and ``2g`` bands along the inner (shared) index.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from cellweave.functions.arithmetic import ceil_div


def _fourth_root(value: Column) -> Column:
    return greatest(lit(1.0), F.round(F.pow(value, 0.25)))


def blocks_per_axis(num_entries: Column) -> Column:
    """Compute ``g`` as an integer-valued double from the total entry count of both operands."""
    return _fourth_root(num_entries / 4)


def loader_blocks_per_axis(num_entries: Column) -> Column:
    """Compute the slightly larger ``g`` that the loader reports for newly generated operands."""
    return _fourth_root(num_entries / 2)


def outer_block(index: Column, block_size: Column | int) -> Column:
    """Return the 1-based block index of a left operand row or a right operand column."""
    return ceil_div(index, block_size)


def band(index: Column, block_size: Column | int) -> Column:
    """Return the 1-based band of the inner index. A band is half as wide as a block."""
    return ceil_div(2 * index, block_size)
