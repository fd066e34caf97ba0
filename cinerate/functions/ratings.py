"""Column expressions over ratings: validity, the rating scale and deviations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ends of the star scale used by the normalized-deviation baseline.
RATING_MIN = 1.0
RATING_MAX = 5.0

# Smoothing constant of the smoothed baseline: pseudo-count added per item.
DEFAULT_ALPHA = 0.0013

# Distance from the global mean below which a value counts as close.
DEFAULT_CLOSE_THRESHOLD = 0.5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(c: str | Column = "rating", lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """True iff the rating is not NULL, not NaN and within [lo, hi]; never NULL."""
    r = _col(c)
    return F.coalesce(r.isNotNull() & ~F.isnan(r) & (r >= F.lit(lo)) & (r <= F.lit(hi)), F.lit(False))


def valid_rating_filter(c: str | Column = "rating", lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Filter form of ``is_valid_rating``: a plain conjunction, so the bounds reach the parquet scan.

    NULL ratings make it NULL, which a filter drops; use ``is_valid_rating``
    wherever the result is negated or counted.
    """
    r = _col(c)
    return r.isNotNull() & (r >= F.lit(lo)) & (r <= F.lit(hi)) & ~F.isnan(r)


def invalid_reason(c: str | Column = "rating", lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """'null', 'nan' or 'out_of_range' for an invalid rating, NULL for a valid one."""
    r = _col(c)
    return (
        F.when(r.isNull(), F.lit("null"))
        .when(F.isnan(r), F.lit("nan"))
        .when((r < F.lit(lo)) | (r > F.lit(hi)), F.lit("out_of_range"))
    )


def rating_scale(x: str | Column, m: str | Column, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Room between a user's mean m and the end of the scale that x points to.

    hi - m when x > m, m - lo when x < m, and 1 when x equals m.
    """
    x, m = _col(x), _col(m)
    return F.when(x > m, F.lit(hi) - m).when(x < m, m - F.lit(lo)).otherwise(F.lit(1.0))


def normalized_deviation(rating: str | Column, user_mean: str | Column,
                         lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """(r - m) / scale(r, m): a rating's deviation from its user's mean, in [-1, 1]."""
    r, m = _col(rating), _col(user_mean)
    return (r - m) / rating_scale(r, m, lo, hi)


def denormalize(user_mean: str | Column, item_deviation: str | Column,
                lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """m + d * scale(m + d, m): maps an item deviation back onto a user's scale.

    NULL when either input is NULL; callers decide the fallback.
    """
    m, d = _col(user_mean), _col(item_deviation)
    return m + d * rating_scale(m + d, m, lo, hi)


def smoothed_deviation(deviation_sum: str | Column, n: str | Column, users: str | Column,
                       alpha: float | Column = DEFAULT_ALPHA) -> Column:
    """(sum + alpha) / (n + U * alpha): shrinks rarely rated items toward zero."""
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return (_col(deviation_sum) + a) / (_col(n) + _col(users) * a)


def is_close(value: str | Column, center: str | Column, threshold: float = DEFAULT_CLOSE_THRESHOLD) -> Column:
    """|value - center| < threshold, strictly."""
    return F.abs(_col(value) - _col(center)) < F.lit(threshold)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
