"""Monetary arithmetic. Amounts stay decimal throughout so that totals can be compared exactly."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, column, fill_null

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# A location has four coverages, and nearly all other amount arrays are shorter.
_UNROLL_LENGTH = 4


def add(*cols: ColumnOrName) -> Column:
    """Sum the columns row-wise, returning null if any input is null."""
    return reduce(operator.add, map(column, cols))


def sum_ignoring_nulls(*cols: ColumnOrName) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return add(*[fill_null(col, 0) for col in cols])


def total(amount: ColumnOrName) -> Column:
    """Sum an amount across rows, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    return fill_null(total(amount), 0)


def totals(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL_TYPE)


def array_sum(
    array_col: ColumnOrName, amount: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum ``amount`` over an array's elements, skipping nulls; return 0 if there are no values.

    Spark interprets higher-order array functions, so the sum is unrolled for arrays of typical
    length to take advantage of code generation.
    """

    def accumulate(acc: Column, x: Column) -> Column:
        return (acc + fill_null(amount(x), 0)).cast(TOTAL_TYPE)

    unrolled_sum = sum_ignoring_nulls(
        *[amount(F.get(array_col, index)) for index in range(_UNROLL_LENGTH)]
    )
    aggregate_sum = F.aggregate(array_col, zero_total(), accumulate)
    return F.when(F.array_size(array_col) > _UNROLL_LENGTH, aggregate_sum).otherwise(
        unrolled_sum.cast(TOTAL_TYPE)
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(column(numerator) * 100.0, column(denominator))
