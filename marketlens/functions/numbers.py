"""Expressions for monetary amounts, ratios and binning. Division by zero returns null, even in ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY)


def divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``. Equal nonzero values give exactly 100."""
    return divide(part, total) * 100


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)


def exact_mean(amount: Column | str) -> Column:
    """Return the mean of decimals as a double. Spark's ``avg`` would round to the input scale plus four."""
    return divide(F.sum(amount), F.count(amount))


def divide_half_up(
    numerator: Column | str,
    denominator: Column | str,
    digits: int = 18,
    places: int = 2,
) -> Column:
    """Divide counts or amounts as decimals to avoid floating-point error, rounding halves away from zero."""
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(22,2)"), as_column(denominator).cast(MONEY)
    )
    return quotient.cast(f"decimal({digits},{places})")


def amount_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two amounts, rounded to the nearest double.

    Whole cents are exactly representable as doubles, so equal ratios such as 0.30/3.00 and 0.10/1.00 give
    the same result. They therefore tie when ranked and fall on the same side of a bin edge.
    """
    return divide(F.col(numerator) * 100, F.col(denominator) * 100)


def bin_number(value: Column | str, edges: Sequence[Column | float]) -> Column:
    """Return the 0-based bin index: the number of ascending edges strictly below the value. Bins are right-closed."""
    return sum(((as_column(value) > edge).cast("int") for edge in edges), F.lit(0))


def bin_label(bin_index: Column | str, labels: Sequence[str]) -> Column:
    """Return the label for a 1-based bin index."""
    return F.element_at(F.lit(list(labels)), as_column(bin_index))
