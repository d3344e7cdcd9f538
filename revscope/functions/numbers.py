"""Exact rounding and share helpers.

Figures are rounded half to even on their exact value. Doubles cannot hold
most decimal ties exactly (2.675 is stored as 2.67499...), so means and shares
are rounded from an exact integer ratio: numerator and denominator are kept as
``DECIMAL(38, 0)`` and the quotient is rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"
# Scale used to read doubles as exact decimals: values are taken at their
# shortest decimal form, which keeps prices like 19.99 exact. 18 places hold
# every digit of a double of 0.01 or more.
VALUE_SCALE = 18
# Up to here there is room for products with small numbers.
MOST_UNITS = 1e15


def _int(c: Column) -> Column:
    return c.cast(INT38)


def round_ratio(num: Column, den: Column, decimals: int) -> Column:
    """Round ``num / den`` half to even at ``decimals`` places, exactly.

    ``num`` and ``den`` must be integral; ``den`` must be positive. Returns a
    double (null when ``den`` is null or zero).
    """
    scale = F.lit(10 ** decimals).cast(INT38)
    n = _int(F.abs(_int(num)) * scale)
    d = _int(den)
    q = _int((n - F.pmod(n, d)) / d)
    r = _int(n - q * d)
    twice = _int(r * 2)
    rounded = (F.when(twice > d, q + 1)
               .when(twice < d, q)
               .otherwise(q + F.pmod(q, F.lit(2).cast(INT38))))
    value = F.signum(num.cast("double")) * rounded.cast("double") / float(10 ** decimals)
    return F.when(d > 0, value + F.lit(0.0))


def whole_units(c: Column) -> Column:
    """A double as a whole number of ``10 ** -VALUE_SCALE``; null beyond ``MOST_UNITS``."""
    return F.when(F.abs(c) <= MOST_UNITS, _int(c.cast(f"decimal(38,{VALUE_SCALE})") * F.lit(10 ** VALUE_SCALE)))


def exact_sum(c: Column, scale: int = VALUE_SCALE) -> Column:
    """Aggregate: exact integer sum of ``c`` scaled by ``10 ** scale``."""
    return F.sum(_int(c.cast(f"decimal(38,{scale})") * F.lit(10 ** scale)))


def rounded_mean(c: Column, decimals: int = 2) -> Column:
    """Aggregate: mean of non-null ``c`` rounded half to even on its exact value.

    Null when there is no value.
    """
    return round_ratio(exact_sum(c), _int(F.count(c)) * _int(F.lit(10 ** VALUE_SCALE)), decimals)


def share_pct(cond: Column) -> Column:
    """Aggregate: 100 x rows where ``cond`` holds / all rows, unrounded.

    Rows where ``cond`` is null count in the denominator only.
    """
    return F.try_divide(F.count_if(cond) * F.lit(100.0), F.count(F.lit(1)).cast("double"))


def rounded_share_pct(cond: Column, decimals: int = 2) -> Column:
    """Aggregate: ``share_pct`` rounded half to even on its exact value."""
    return round_ratio(F.count_if(cond) * F.lit(100), F.count(F.lit(1)), decimals)


def round_half_even(c: Column, decimals: int) -> Column:
    """Round a double half to even on its shortest decimal form.

    The value is first read as a decimal with 18 places, enough for every
    digit of a double below 10**20, so no earlier rounding step can create a
    false tie.
    """
    scaled = c.cast("decimal(38,18)")
    return F.bround(scaled, decimals).cast("double")
