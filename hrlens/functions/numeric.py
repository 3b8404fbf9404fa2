"""Exact rounding of ratios.

Rates, means and gaps are rounded half away from zero. Rounding a double or a
Spark decimal quotient (which Spark cuts to a fixed number of places) can land
on the wrong side of a tie, so every ratio here is formed from whole numbers
and divided with integer division:

    round(n / d, s) = sign(n·d) · ((2·|n|·10^s + |d|) div (2·|d|)) / 10^s
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def _whole(c: Column) -> Column:
    return c.cast(WHOLE)


def unscaled(c: Column, scale: int) -> Column:
    """A decimal of the given scale as the whole number of its smallest units."""
    return _whole(c * F.lit(10**scale))


def exact_ratio(num: Column, den: Column, scale: int = 2, precision: int = 12) -> Column:
    """num / den rounded half away from zero to `scale` places.

    num and den hold whole numbers. The result is decimal(precision, scale),
    NULL when den is 0 or NULL.
    """
    n = _whole(num)
    d = _whole(den)
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = _whole(signed) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(DecimalType(precision, scale)))


def pct(num: Column, den: Column, scale: int = 2, precision: int = 12) -> Column:
    """100·num/den rounded half away from zero; NULL when den is 0 or NULL."""
    return exact_ratio(_whole(num) * F.lit(100), den, scale, precision)


def exact_mean(total: Column, count: Column, input_scale: int, scale: int, precision: int) -> Column:
    """total / count, where total is a sum of decimals with `input_scale` places."""
    return exact_ratio(unscaled(total, input_scale), _whole(count) * F.lit(10**input_scale), scale, precision)


def mean_of_ratios(total: Column, count: Column, input_scale: int, scale: int, precision: int) -> Column:
    """total / count, where total sums ratios that were themselves cut to `input_scale` places.

    Cutting moves the mean by less than the last place carried. Rounding four places earlier
    first undoes that, so a mean that is exactly a tie rounds away from zero as it should.
    """
    return round_half_away(exact_mean(total, count, input_scale, input_scale - 4, 38), scale, precision)


def round_half_away(c: Column, scale: int, precision: int) -> Column:
    """Round an exact decimal half away from zero (Spark's decimal ROUND is HALF_UP)."""
    return F.round(c, scale).cast(DecimalType(precision, scale))
