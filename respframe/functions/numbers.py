"""Column expressions for null and non-finite values, doses and exact arithmetic."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from respframe.functions import ColumnLike, column

# Sign-preserving replacements for infinite model inputs. Dose 0 is a valid condition whose log dose is -inf.
INFINITY_REPLACEMENTS = {"log_dose": 5.0, "time_h": 0.0, "value": 0.0}


def is_finite(number: ColumnLike) -> Column:
    """Return whether a number is finite, or null for null. Spark orders NaN above infinity, so two bounds suffice."""
    return (column(number) > -math.inf) & (column(number) < math.inf)


def finite_or(number: ColumnLike, default: int | None) -> Column:
    return F.when(is_finite(number), column(number)).otherwise(default)


def nan_to_null(number: ColumnLike) -> Column:
    """Replace NaN with null so that aggregates skip it and it groups with other nulls."""
    return F.when(~F.isnan(number), column(number))


def finite_model_input(col_name: str, dtype: str = "double") -> Column:
    """Replace null and NaN with 0, and infinities with the column's signed `INFINITY_REPLACEMENTS` value."""
    number = F.col(col_name).cast(dtype)
    finite = F.when(is_finite(number), number)
    if replacement := INFINITY_REPLACEMENTS[col_name]:
        finite = finite.when(number == math.inf, replacement).when(
            number == -math.inf, -replacement
        )
    return finite.otherwise(0).cast(dtype)


def log10_dose(dose: ColumnLike) -> Column:
    """Return the base-10 logarithm of a dose: -inf for 0 and null for a negative dose."""
    return F.when(column(dose) == 0, -math.inf).otherwise(F.log10(dose))


def parse_floats(strings: ColumnLike) -> Column:
    """Parse an array of decimal strings as 32-bit floats. Invalid or non-finite elements become null.

    A plain Spark cast would also accept 'nan', '1f' and '2d'.
    """

    def null_if_invalid(text: Column, number: Column) -> Column:
        return F.when(
            (F.abs(number) < math.inf) & (F.substring(text, -1, 1) <= "9"), number
        )

    return F.zip_with(
        strings,
        column(strings).try_cast("array<double>").cast("array<float>"),
        null_if_invalid,
    )


def floor_fraction(count: ColumnLike, fraction: float | Decimal) -> Column:
    """Compute floor(fraction * count) in decimal arithmetic, so that 0.29 of 100 gives 29 rather than 28."""
    return F.floor(column(count) * F.lit(Decimal(str(fraction)))).cast("long")


def floor_div(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer division."""
    return F.call_function(
        "div", column(dividend).cast("long"), F.lit(divisor).cast("long")
    )


def ceil_div(dividend: ColumnLike, divisor: Column | int) -> Column:
    return floor_div(column(dividend) + divisor - 1, divisor)


def finite_abs_sum(number: ColumnLike) -> Column:
    """Sum a group's absolute values, treating null and non-finite values as 0. A cheap checksum for stored rows."""
    return F.sum(F.abs(finite_or(number, 0)))
