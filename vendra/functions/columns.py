"""Column -> Column helpers used across the models.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and ratios are rounded through this decimal type, so that halves round
# away from zero on the decimal value rather than on the binary double.
ROUNDING_TYPE = DecimalType(38, 9)

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round to two decimals, halves away from zero; returns a double."""
    return F.round(_c(c).cast(ROUNDING_TYPE), 2).cast("double")


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, NULL when ``b`` is 0 or NULL (never raises)."""
    b = _c(b)
    return F.when(b != 0, _c(a).cast("double") / b.cast("double"))


def pct(a: Column | str, b: Column | str) -> Column:
    """``round(100 * a / b, 2)``, NULL when ``b`` is 0 or NULL."""
    return r2(safe_div(F.lit(100.0) * _c(a), b))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that reads 0 instead of NULL when nothing was summed."""
    return F.coalesce(F.sum(_c(c)), F.lit(0).cast("double"))


def to_ts(value: str) -> Column:
    """A timestamp literal from ``'yyyy-MM-dd[ HH:mm:ss]'`` text."""
    return F.lit(value).cast("timestamp")


def elapsed_hours(end: Column | str, start: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` divided by 3600, rounded to two places."""
    return r2(F.timestamp_diff("SECOND", _c(start), _c(end)) / F.lit(3600.0))


def whole_hours(end: Column | str, start: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero, as a double."""
    return F.timestamp_diff("HOUR", _c(start), _c(end)).cast("double")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Days between the dates of two stamps (23:59 to 00:01 is one day)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def month_index(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months from ``earlier`` to ``later``: 12 x year difference + month difference."""
    later, earlier = _c(later), _c(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("long")


def sunday_week(d: Column | str) -> Column:
    """Week of the year 0-53 with weeks starting on Sunday (days before the first Sunday are week 0)."""
    d = _c(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def distance_km(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Great-circle distance by the spherical law of cosines, longitude first.

    The cosine is clamped to [-1, 1] so that rounding never makes ``acos``
    return NaN for a point and itself.
    """
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    x = F.cos(phi1) * F.cos(phi2) * F.cos(dlam) + F.sin(phi1) * F.sin(phi2)
    clamped = F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamped)


def split_key(key: Column | str) -> Column:
    """An integer key to join by where the other side has been grouped by the same column.

    Spark would reuse that side's partitioning, and could then not split a key
    that holds a large share of the rows. With a key of its own both sides are
    shuffled for the join, so that adaptive execution deals the heavy key's rows
    to several tasks.
    """
    return F.bitwise_not(_c(key))
