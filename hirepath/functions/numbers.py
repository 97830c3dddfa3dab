"""Number rules: lenient numeric parsing and exact rounding of ratios and day counts.

Rounded values are computed from the integer inputs with integer arithmetic, so a true tie such
as 1/16 = 0.0625 or 10.125 days rounds the same way on every engine, with no floating-point
drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirepath.functions.text import WHITESPACE

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_DEC = "decimal(38,0)"


def plain_number(col: Column) -> Column:
    """DOUBLE of a text holding a plain number (surrounding white space ignored), else NULL."""
    text = F.btrim(col, F.lit(WHITESPACE))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for non-negative integers a and positive integers b."""
    a = a.cast(_DEC)
    b = b.cast(_DEC)
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column, den: Column, digits: int = 3) -> Column:
    """num / den rounded to ``digits`` decimals, halves away from zero; NULL when den is 0.

    Both arguments are non-negative counts.
    """
    scale = 10**digits
    q = _floor_div(num.cast(_DEC) * (2 * scale) + den, den.cast(_DEC) * 2)
    return F.when(den != 0, q / F.lit(float(scale)))


def ratio_half_even(num: Column, den: Column, digits: int = 3) -> Column:
    """num / den rounded to ``digits`` decimals, exact halves to the even digit; NULL when den is 0."""
    scale = 10**digits
    q = num.cast(_DEC) * scale
    r = _floor_div(q, den)
    rem2 = (q - r.cast(_DEC) * den) * 2
    rounded = (
        F.when(rem2 > den, r + 1).when(rem2 < den, r).otherwise(r + F.pmod(r, F.lit(2)))
    )
    return F.when(den != 0, rounded / F.lit(float(scale)))


def days_half_up(seconds: Column) -> Column:
    """Days of a whole-second duration, rounded to 2 decimals with halves away from zero."""
    mag = _floor_div(F.abs(seconds).cast(_DEC) * 200 + 86400, F.lit(172800))
    return F.signum(seconds) * mag / F.lit(100.0)


def mean_days_half_up(total_seconds: Column, n: Column) -> Column:
    """Mean days (total_seconds / n / 86400) rounded to 2 decimals, halves away from zero."""
    den = n.cast(_DEC) * 172800
    mag = _floor_div(F.abs(total_seconds).cast(_DEC) * 200 + n.cast(_DEC) * 86400, den)
    return F.when(n > 0, F.signum(total_seconds) * mag / F.lit(100.0))
