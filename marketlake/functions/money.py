"""Exact money arithmetic.

Prices are stored as doubles, but totals are summed as decimals so that a total
does not depend on summation order or partitioning, and are rounded half away
from zero before going back to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlake.functions.common import as_col

# Up to 28 digits before the point and 10 after it, for single values and for sums.
# A value or sum beyond that fails the job with an error that names it.
MONEY = DecimalType(38, 10)
# Totals of whole numbers; dividing two of them keeps 19 decimals.
WHOLE = DecimalType(19, 0)


def to_money(c: Column | str) -> Column:
    return as_col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Decimal sum of the non-NULL values (NULL if none)."""
    return F.sum(to_money(c))


def rounded(dec: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(dec, places).cast("double")


def money_sum(c: Column | str, places: int = 2) -> Column:
    """Exact sum of the non-NULL values rounded to `places`, as double; NULL if none."""
    return rounded(exact_sum(c), places)


def money_sum_or_zero(c: Column | str, places: int = 2) -> Column:
    return rounded(F.coalesce(exact_sum(c), F.lit(0).cast(MONEY)), places)


def mean(total: Column, count: Column) -> Column:
    """total / count as double, unrounded; NULL when count is 0 or NULL."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Mean of whole numbers, rounded half away from zero only once."""
    return rounded(F.try_divide(total.cast(WHOLE), count.cast(WHOLE)), places)
