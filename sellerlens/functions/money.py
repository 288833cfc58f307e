"""Money sums and rounded ratios.

Money arrives as doubles. Sums are taken over a decimal image of each value
so the total is exact and does not depend on the order Spark adds partial
sums in; rounding happens once, at the end, half away from zero. Ratios of
whole numbers are rounded with integer arithmetic, never through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,10)"
MONEY = "decimal(18,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """Decimal image of a money value (doubles keep their shortest decimal form)."""
    return col_(c).cast(WIDE)


def money(c, dp: int = 2) -> Column:
    """Round a value to ``dp`` places, as decimal(18, dp)."""
    return F.round(exact(c), dp).cast(f"decimal(18,{dp})")


def money_sum(c, zero_if_none: bool = True, dp: int = 2) -> Column:
    """Exact sum of a money column rounded to ``dp`` places; nulls count as 0."""
    total = F.sum(exact(c))
    if zero_if_none:
        total = F.coalesce(total, F.lit(0).cast(WIDE))
    return F.round(total, dp).cast(f"decimal(18,{dp})")


def exact_sum(c) -> Column:
    """Unrounded exact sum (nulls ignored, null when every value is null)."""
    return F.sum(exact(c))


def int_ratio(num, den, dp: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``dp`` places.

    ``num`` and ``den`` are whole numbers. The division runs on integers, so
    no value near a rounding boundary is pushed across it. Null when den is 0.
    """
    num, den = col_(num).cast("decimal(38,0)"), col_(den).cast("decimal(38,0)")
    unit = 10 ** dp
    scaled = num * F.lit(scale * unit).cast("decimal(38,0)")
    doubled, step = F.abs(scaled) * 2 + F.abs(den), F.abs(den) * 2
    # Taking the remainder off first makes the division exact; decimal division alone keeps six places only.
    q = (doubled - doubled % step) / step
    signed = F.when((scaled < 0) != (den < 0), -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal(38,{dp})")
    return F.when(den == 0, F.lit(None)).otherwise(value)


def pct(num, den, dp: int = 1) -> Column:
    """Percentage ``100 * num / den`` of whole numbers, half up to ``dp`` places."""
    return int_ratio(num, den, dp=dp, scale=100)


def cents(c) -> Column:
    """A decimal money value as whole cents (exact for up to two places)."""
    return (exact(c) * 100).cast("decimal(38,0)")


def dec_ratio(num, den, dp: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` for money values with at most two decimals."""
    return int_ratio(cents(num), cents(den), dp=dp, scale=scale)


def exact_ratio(num, den, dp: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` for values with up to ten decimals, rounded once."""
    units = lambda c: (exact(c) * F.lit(10 ** 10).cast("decimal(11,0)")).cast("decimal(38,0)")
    return int_ratio(units(num), units(den), dp=dp, scale=scale)


def money_per(num, den, dp: int = 2) -> Column:
    """Money ``num`` divided by a count ``den``, half up to ``dp`` places."""
    return int_ratio(cents(num), col_(den).cast("decimal(20,0)") * 100, dp=dp)


def safe_div(num, den) -> Column:
    """Plain ratio, null when the divisor is 0 or null."""
    return F.try_divide(col_(num), col_(den))
