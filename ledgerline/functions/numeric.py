"""Division, rounding and averaging rules for money and ratios.

Money stays ``decimal`` until the final projection so sums are exact and do
not depend on partitioning.  Divisions never raise: a zero or null
denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null on a zero or null denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` as a double; null on a zero or null denominator."""
    return ratio(numerator, denominator) * F.lit(100.0)


def exact_percent_2dp(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` of decimals, rounded once, half away from zero,
    to 2 places and returned as a double; null on a zero or null denominator.

    A decimal quotient keeps few places, and rounding it again could cross a tie, so
    the hundredths are counted by whole division instead."""
    n, d = _col(numerator), _col(denominator)
    twice = F.abs(d) * F.lit(2)
    doubled = F.abs(n) * F.lit(20000) + F.abs(d)
    hundredths = F.try_divide(doubled - F.try_mod(doubled, twice), twice).cast("double")
    return hundredths * F.signum(n) * F.signum(d) / F.lit(100.0)


def round_2dp_double(value: Column | str) -> Column:
    """Round a double to 2 places, half away from zero."""
    return F.round(_col(value), 2)


def mean_money(col: Column | str) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum divided by the count.

    ``avg`` on a decimal stops at a fixed number of places; dividing the exact
    sum keeps full double precision.
    """
    c = _col(col)
    return ratio(F.sum(c), F.count(c))


def mean(col: Column | str) -> Column:
    """Mean of the non-null values of any numeric column, as a double."""
    c = _col(col)
    return ratio(F.sum(c), F.count(c))
