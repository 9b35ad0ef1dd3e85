"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on evaluation order, and therefore on partitioning and retries. This module treats each
amount as the decimal value of its string representation. Amounts are summed exactly and rounded once (half away from
zero) when converted back to doubles. NaN and infinity are treated as null. No other value is ever skipped: an amount
or sum that overflows `EXACT_TYPE` (1e21 or more) fails the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)

# The scale covers every decimal place of any double >= 1. The precision leaves one digit for the carry, so Spark adds
# without rounding. The warehouse SQL uses the same type.
EXACT_TYPE = "decimal(37,16)"

_OVERFLOW_MESSAGE = f"An amount of money is too large for {EXACT_TYPE}."

# Below this limit, a whole-cent amount has at most 15 significant digits, so it round-trips through a double exactly.
_FAST_PATH_LIMIT = 1e13


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null."""
    return when(F.abs(amount) < float("inf"), _to_column(amount))


def exact(amount: Column | str) -> Column:
    """Convert an amount to a decimal. Whole-cent amounts, the common case, skip string formatting and parsing."""
    amount = _to_column(amount)
    from_cents = (_to_cents(amount).cast("decimal(15,0)") * lit(Decimal("0.01"))).cast(
        EXACT_TYPE
    )
    return when(_is_whole_cents(amount), from_cents).when(
        F.abs(amount) < float("inf"), _to_exact_decimal(amount)
    )


def exact_sum(amount: Column | str) -> Column:
    """Aggregate function: return the sum as a decimal, ignoring nulls, or null if there are no values."""
    return when(
        count(finite_or_null(amount)) > 0, _to_exact_decimal(F.sum(exact(amount)))
    )


def to_money(exact_amount: Column | str) -> Column:
    """Round a decimal to the nearest cent and cast it to double."""
    return F.round(exact_amount, 2).cast("double")


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum rounded to cents, ignoring nulls, or null if there are no values."""
    return to_money(exact_sum(amount))


def mean(amount: Column | str) -> Column:
    """Aggregate function: return the mean rounded to cents, ignoring nulls, or null if there are no values."""
    # A low-precision divisor lets Spark keep 17 decimal places in the quotient.
    return to_money(
        try_divide(
            exact_sum(amount), count(finite_or_null(amount)).cast("decimal(13,0)")
        )
    )


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Subtract two amounts, rounding to cents. Whole cents use integer math, which is faster and equally exact."""
    left = _to_column(minuend)
    right = _to_column(subtrahend)
    fast_path = when(
        _is_whole_cents(left) & _is_whole_cents(right),
        (_to_cents(left) - _to_cents(right)) / 100,
    )
    return fast_path.otherwise(to_money(exact(left) - exact(right)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two cent-rounded amounts to four decimal places, or 0 if the denominator is 0."""
    dividend, divisor = (
        _to_column(amount).cast("decimal(24,2)") for amount in (numerator, denominator)
    )
    return when(divisor == 0, 0.0).otherwise(
        F.round(try_divide(dividend, divisor), 4).cast("double")
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _is_whole_cents(amount: Column) -> Column:
    return (rint(amount * 100) / 100 == amount) & (F.abs(amount) < _FAST_PATH_LIMIT)


def _to_cents(amount: Column) -> Column:
    return rint(amount * 100).cast("long")


def _to_exact_decimal(number: Column) -> Column:
    """Cast a non-null number to `EXACT_TYPE`, raising on overflow regardless of ANSI mode."""
    return coalesce(number.try_cast(EXACT_TYPE), raise_error(_OVERFLOW_MESSAGE))
