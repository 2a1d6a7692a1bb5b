"""Approximate equality checks for model results."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StructType,
)

from perilworks.functions.columns import all_of, is_true


@dataclass(frozen=True)
class Tolerance:
    """Comparison tolerances: relative for rates and absolute for monetary amounts.

    Two numbers with magnitude below 1 are treated as rates and match within ``relative`` times the
    larger magnitude. Others match if they differ by at most ``absolute`` after half-even rounding
    to ``decimals`` places. If ``decimals`` is None, the relative tolerance applies to all numbers.
    """

    relative: float = 1e-9
    decimals: int | None = 2
    absolute: float = 100.0

    def agree(
        self, left: Column, right: Column, dtype: DataType = DoubleType()
    ) -> Column:
        """Check whether two values of type ``dtype`` match within tolerance.

        The comparison is null-safe: it never returns null, and null matches only null. Arrays are
        compared by position, maps by key and structs by field. Strings and all other non-numeric
        types must match exactly.
        """
        if isinstance(dtype, NumericType):
            return self._numbers_agree(left, right)
        if isinstance(dtype, (ArrayType, MapType, StructType)):
            both_non_null = left.isNotNull() & right.isNotNull()
            return F.when(
                both_non_null, self._parts_agree(left, right, dtype)
            ).otherwise(left.isNull() & right.isNull())
        return left.eqNullSafe(right)

    def _numbers_agree(self, left: Column, right: Column) -> Column:
        left_double = left.cast("double")
        right_double = right.cast("double")
        max_magnitude = F.greatest(F.abs(left_double), F.abs(right_double))
        is_close = F.abs(left_double - right_double) <= max_magnitude * self.relative
        if self.decimals is not None:
            # Round the difference too, to remove floating-point error from the subtraction.
            diff = F.bround(left_double, self.decimals) - F.bround(
                right_double, self.decimals
            )
            within_abs_tolerance = F.abs(F.bround(diff, self.decimals)) <= self.absolute
            is_close = F.when(max_magnitude < 1, is_close).otherwise(
                within_abs_tolerance
            )
        # Check equality first to short-circuit the expensive rounding for most values.
        return left.eqNullSafe(right) | is_true(is_close)

    def _parts_agree(self, left: Column, right: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return all_of(
                self.agree(left[f.name], right[f.name], f.dataType)
                for f in dtype.fields
            )
        if isinstance(dtype, ArrayType):
            matches = F.zip_with(
                left, right, lambda a, b: self.agree(a, b, dtype.elementType)
            )
        else:
            matches = F.transform(
                F.map_keys(left),
                lambda key: F.map_contains_key(right, key)
                & self.agree(left[key], right[key], dtype.valueType),
            )
        return (F.size(left) == F.size(right)) & F.forall(
            matches, lambda is_match: is_match
        )
