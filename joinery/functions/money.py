"""Exact money arithmetic.

Amounts are decimals with two places.  Rounding is half away from zero, as the stored prices were
produced.  Where a quotient must be rounded to cents, the division is done on whole cents with an
exact integer correction, so no intermediate rounding can move a half cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column, precision: int = 38) -> Column:
    """A two-place decimal as a whole number of cents (exact)."""
    return (amount * F.lit(100)).cast(f"decimal({precision},0)")


def from_cents(count: Column, precision: int = 18) -> Column:
    """Whole cents back to a two-place decimal (exact)."""
    return (count.cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of num / den for whole-number decimals with den > 0."""
    guess = F.floor(num / den).cast("decimal(38,0)")
    return (
        F.when(guess * den > num, guess - 1)
        .when((guess + 1) * den <= num, guess + 1)
        .otherwise(guess)
    )


def prorate(amount: Column, part: Column, whole: Column, precision: int = 18) -> Column:
    """amount × part / whole, rounded to cents half away from zero; NULL unless whole > 0.

    All three are two-place decimals.  The quotient is first taken in doubles: below 10¹² cents
    its error is under 5·10⁻⁴ cent, so wherever it lies more than 10⁻³ cent from a half cent
    the rounded double is the exact answer.  The remaining rows (near a half cent, or very
    large) take the exact path on whole cents: with n = amount·part and w = whole in cents, the
    result is sign(n) · floor((2|n| + w) / 2w).
    """
    approx = amount.cast("double") * part.cast("double") / whole.cast("double") * F.lit(100.0)
    near_half = F.abs(approx - F.floor(approx) - F.lit(0.5)) <= F.lit(1e-3)
    safe = (F.abs(approx) < F.lit(1e12)) & ~near_half
    fast = F.when(approx >= 0, F.floor(approx + F.lit(0.5))).otherwise(
        -F.floor(-approx + F.lit(0.5)))
    n = cents(amount, 20) * cents(part, 20)
    w = cents(whole, 30)
    rounded = floor_div(F.abs(n) * 2 + w, w * 2)
    exact = F.when(n < 0, -rounded).otherwise(rounded)
    return F.when(whole > 0, F.when(safe, from_cents(fast, precision))
                  .otherwise(from_cents(exact, precision)))


def round_cents(value: Column, precision: int = 38) -> Column:
    """Round a decimal to cents, half away from zero."""
    return F.round(value, 2).cast(f"decimal({precision},2)")


def percent_of(amount: Column, percent: Column, precision: int = 12) -> Column:
    """amount × (percent / 100), rounded to cents; a discount of 0.15 is 0.15 %."""
    return round_cents(amount * percent / F.lit(100), precision)
