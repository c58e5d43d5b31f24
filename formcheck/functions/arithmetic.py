"""Arithmetic helpers for the validation checks.

Form values have at most two decimal places. They are summed as ``EXACT_DECIMAL`` so that totals do
not depend on row order, and are rounded half-even (``rint``, ``bround``), never half-up
(``round``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnan,
    lit,
    nanvl,
    regexp_replace,
    rint,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

EXACT_DECIMAL = DecimalType(28, 2)


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning infinity with the numerator's sign for x / 0 and NaN for 0 / 0.

    Costs with zero hours must be flagged, so division by zero cannot raise (as ``/`` does) or
    return null (as ``try_divide`` does). A null operand still returns null.
    """
    zero_division_result = signum(numerator) * float("inf")
    return when(denominator == 0, zero_division_result).otherwise(
        numerator / denominator
    )


def yearly_change(this_year: Column, last_year: Column) -> Column:
    """Return the magnitude of the relative year-over-year change.

    Falls back to the absolute difference if ``last_year`` is 0. An undefined change returns null
    rather than NaN, which Spark treats as greater than any threshold.
    """
    change = when(last_year == 0, this_year).otherwise(
        (last_year - this_year) / last_year
    )
    return nanvl(F.abs(change), lit(None))


def percentage(part: Column, whole: Column, decimals: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half-even; null if ``whole`` is 0."""
    scale = 10**decimals
    return rint(try_divide(part, whole) * 100 * scale) / scale


def format_number(value: Column, is_whole: bool = False) -> Column:
    """Format a report value as fixed-point with one or two decimals, or none if ``is_whole``."""
    digits = value.try_cast(DecimalType(38, 0 if is_whole else 2)).cast("string")
    return (
        when(isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .otherwise(digits if is_whole else regexp_replace(digits, r"0\z", ""))
    )
