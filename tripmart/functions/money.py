"""Money parsing: fare text to ``DECIMAL(10,2)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def parse_price(c: Column | str) -> Column:
    """Fare text to ``decimal(10,2)``, or NULL when it is not valid money.

    Outer spaces are removed; plain and exponent notation are accepted; the value is
    rounded half away from zero to 2 decimals and must then have at most 8 integer
    digits. ``'12,40'``, ``''``, ``'N/A'`` and ``'100000000'`` give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast(MONEY)


def price_breaks_contract(c: Column | str) -> Column:
    """True when a non-NULL fare text is not valid money (NULL is always valid)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & parse_price(col).isNull()


def _half_away_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly (``den > 0``).

    Uses Spark's integral ``div`` on ``decimal(38,0)`` operands, so no intermediate
    value is rounded.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(num) * 2 + den, den * 2).cast("decimal(38,0)")
    return F.signum(num).cast("decimal(38,0)") * q


def exact_mean(total: Column, count: Column, steps: tuple[int, ...] = (6, 2)) -> Column:
    """Exact decimal mean of money, rounded half away from zero through ``steps``.

    ``total`` is a sum of ``decimal(_,2)`` values and ``count`` how many there were.
    The default rounds to 6 decimals and then to 2 (the stored mean fare); ``(2,)``
    rounds once. Computed in integer units, so no step goes through doubles. NULL
    when ``count`` is zero.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    scale = steps[0]
    value = _half_away_div(cents * F.lit(10 ** (scale - 2)).cast("decimal(38,0)"), n)
    for step in steps[1:]:
        value = _half_away_div(value, F.lit(10 ** (scale - step)))
        scale = step
    mean = value / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(count > 0, mean.cast(MONEY))
