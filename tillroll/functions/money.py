"""Exact money and ratio arithmetic.

Money is DECIMAL throughout: a line amount is rounded half up to the cent
before any sum, and sums are DECIMAL(38,2). Ratios that a report prints as a
rounded double are computed on integers, so that rounding is exact for
every input instead of depending on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import AMOUNT_TYPE, TOTAL_TYPE

_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price, rounded half up to 2 places, as DECIMAL(18,2)."""
    product = _col(quantity).cast("decimal(20,0)") * _col(unit_price)
    return F.round(product, 2).try_cast(AMOUNT_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts as DECIMAL(38,2); NULL over no rows."""
    return F.sum(_col(c)).cast(TOTAL_TYPE)


def _cents(c: Column) -> Column:
    """An amount with at most 2 places, or a count, as a whole number of hundredths."""
    return (c.cast("decimal(38,2)") * 100).cast(_INT)


def _div(x: Column, d: Column) -> Column:
    """Integral division truncating toward zero, as a long (Spark's `div`)."""
    return F.call_function("div", x, d)


def _rounded_quotient(x: Column, d: Column, half_even: bool) -> Column:
    """x / d rounded to a whole number, half away from zero or half to even.

    x and d are integer-valued decimals; the result is a long.
    """
    quotient = _div(x, d)
    remainder = x - quotient.cast(_INT) * d
    twice = F.abs(remainder) * 2
    step = F.when(F.signum(x) * F.signum(d) < 0, F.lit(-1)).otherwise(F.lit(1))
    if half_even:
        bump = (twice > F.abs(d)) | ((twice == F.abs(d)) & (F.abs(quotient) % 2 == 1))
    else:
        bump = twice >= F.abs(d)
    return F.when(bump, quotient + step).otherwise(quotient)


def ratio_rounded(
    numerator: Column | str,
    denominator: Column | str,
    places: int = 2,
    scale: int = 100,
    half_even: bool = False,
) -> Column:
    """scale x numerator / denominator rounded to `places`, as a double.

    Inputs are counts or amounts with at most two places. Rounding is exact
    (half up, or half to even when asked) on the true quotient. NULL when the
    denominator is NULL or 0.
    """
    num = _cents(_col(numerator)) * (scale * 10**places)
    den = _cents(_col(denominator))
    q = _rounded_quotient(num, den, half_even)
    return F.when(den != 0, q.cast("double") / float(10**places))


def mean_rounded_money(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half up to the cent, as DECIMAL(38,2); NULL when count is 0."""
    num = _cents(_col(total))
    den = _col(count).cast(_INT)
    q = _rounded_quotient(num, den, half_even=False)
    return F.when(den != 0, (q.cast(_INT) / 100).cast(TOTAL_TYPE))


def mean_rounded_double(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """total / count rounded half up to `places`, as a double; NULL when count is 0."""
    return ratio_rounded(total, count, places=places, scale=1)
