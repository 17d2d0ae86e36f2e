"""Exact money arithmetic.

Amounts have cent precision, prorated shares keep 11 decimal places, and totals are rounded to cents
once, after aggregation. All rounding is half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
EXACT_TYPE = "decimal(38,11)"

_SHARE_TYPE = "decimal(27,11)"
_BILLION = 10**9


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(18,0)") * Decimal("0.01")).cast(AMOUNT_TYPE)


def prorate(cents: Column, days: Column, period_days: Column) -> Column:
    """Prorate ``cents`` by ``days / period_days``, returning dollars rounded once to 11 decimals.

    Uses long division on 64-bit integers: whole cents first, then billionths of a cent from the
    remainder. The result matches decimal division at about half the cost, and no step can overflow.
    """
    scaled_remainder = (cents % period_days) * days
    whole_cents = integer_divide(cents, period_days) * days + integer_divide(
        scaled_remainder, period_days
    )
    half_billionths = integer_divide(
        (scaled_remainder % period_days) * (2 * _BILLION), period_days
    )
    billionths = half_billionths - integer_divide(half_billionths, 2)
    fraction = billionths.cast("decimal(10,0)") * Decimal("1e-11")
    return (from_cents(whole_cents) + fraction).cast(EXACT_TYPE)


def multiply_share(share: Column, row_count: Column) -> Column:
    """Multiply a prorated share by a row count, preserving all 11 decimal places.

    Spark would reduce a direct product's scale to six to fit a 20-digit count, so counts of a
    billion or more are split into high and low parts.
    """
    share = share.cast(_SHARE_TYPE)
    low_product = share * (row_count % _BILLION).cast("decimal(9,0)")
    high_product = (
        share * integer_divide(row_count, _BILLION).cast("decimal(10,0)")
    ).cast(_SHARE_TYPE) * _BILLION
    return F.when(F.abs(row_count) < _BILLION, low_product).otherwise(
        low_product + high_product.cast("decimal(37,11)")
    )


def round_to_cents(value: Column) -> Column:
    """Round a total to cents, preserving nulls."""
    return value.cast(TOTAL_TYPE)


def round_to_cents_or_zero(value: Column) -> Column:
    """Round a total to cents, replacing null with 0."""
    return F.coalesce(round_to_cents(value), F.lit(0).cast(TOTAL_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
