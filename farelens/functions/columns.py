"""Column expressions: route keys, surrogate keys, money, scores, dates, labels.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation. None depends on the session time zone: UTC dates and instants
are derived from epoch microseconds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null component when key columns are joined for hashing.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Amounts at or above this bound are treated as corrupt and never staged.
MAX_AMOUNT = 1_000_000_000

MICROS_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def route_origin(origin: str | Column = "origin", dest: str | Column = "dest") -> Column:
    """Smaller airport code of the pair, in binary string order."""
    return F.least(_c(origin), _c(dest))


def route_dest(origin: str | Column = "origin", dest: str | Column = "dest") -> Column:
    """Larger airport code of the pair, in binary string order."""
    return F.greatest(_c(origin), _c(dest))


def money(col: str | Column) -> Column:
    """Dollar amount as ``decimal(18,9)``, rounded half-up to nine places."""
    return _c(col).cast("decimal(18,9)")


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values as text joined by hyphens, nulls spelled out."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def deal_score(median: str | Column, price: str | Column) -> Column:
    """(median - price) / median, exact decimal rounded half-up to nine places.

    Null when the median is null or zero; there is no lower bound.
    """
    m, p = _c(median), _c(price)
    return F.round(F.try_divide(m - p, m), 9)


def deal_flag(score: str | Column, threshold: str | Decimal = "0.15") -> Column:
    """Score at or above the threshold, compared as decimals; null for a null score."""
    return _c(score) >= F.lit(Decimal(str(threshold)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_iso_instant(ts: str | Column) -> Column:
    """Instant as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, six fraction digits."""
    micros = F.unix_micros(_c(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (rest / F.lit(3_600_000_000)).cast("long"),
        (rest % F.lit(3_600_000_000) / F.lit(60_000_000)).cast("long"),
        (rest % F.lit(60_000_000) / F.lit(1_000_000)).cast("long"),
        rest % F.lit(1_000_000),
    )


def lead_days(departure_date: str | Column, polled_at: str | Column) -> Column:
    """Whole days from the UTC date of the poll to departure; negative once departed."""
    return F.datediff(_c(departure_date), utc_date(polled_at)).cast("long")


# Booking-lead buckets in days: (label, first day, last day or None for open-ended).
LEAD_BUCKETS = [("0-6", 0, 6), ("7-13", 7, 13), ("14-29", 14, 29), ("30-59", 30, 59), ("60+", 60, None)]


def lead_bucket(days: str | Column) -> Column:
    """Label of the booking-lead bucket for a non-negative lead time; null otherwise."""
    d = _c(days)
    expr = None
    for label, lo, hi in LEAD_BUCKETS:
        cond = (d >= lo) if hi is None else ((d >= lo) & (d <= hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def window_factor(lead: str | Column, rate: str = "0.02", full_price_days: int = 30) -> Column:
    """Booking-window factor 1 + rate * max(0, days - lead): 1.00 far out, higher near departure.

    Null for a null or negative lead time.
    """
    d = _c(lead)
    factor = F.lit(Decimal("1")) + F.lit(Decimal(rate)) * F.greatest(F.lit(0), F.lit(full_price_days) - d)
    return F.when(d >= 0, factor.cast("decimal(10,2)"))


def weekend_factor(departure_date: str | Column, uplift: str = "1.15") -> Column:
    """Factor for Friday and Saturday departures; 1.00 on other days, null for a null date."""
    wd = F.weekday(_c(departure_date))
    return F.when(wd.isin(4, 5), F.lit(Decimal(uplift))).when(
        wd.isNotNull(), F.lit(Decimal("1.00"))
    ).cast("decimal(10,2)")


def expected_fare(median: str | Column, window: str | Column, weekend: str | Column) -> Column:
    """Baseline median times both factors, exact, rounded half-up to cents."""
    return F.round(_c(median) * _c(window) * _c(weekend), 2).cast("decimal(18,2)")


def whole_dollars(amount: str | Column) -> Column:
    """``$`` and the amount rounded half-up to whole dollars, digits only."""
    return F.concat(F.lit("$"), F.round(_c(amount), 0).cast("decimal(38,0)").cast("string"))


def grouped_thousands(count: str | Column) -> Column:
    """Integer in decimal with a comma every three digits."""
    return F.format_number(_c(count), 0)
