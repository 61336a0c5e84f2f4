"""Calendar columns derived from purchase and delivery timestamps.

All functions return native Spark expressions, so they stay inside whole-stage
code generation and work on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day periods by hour of day: 5-11, 12-16, 17-20, anything else (including null) is night.
PERIODS = ("Morning", "Afternoon", "Evening", "Night")
# Full English weekday names, Monday first, for ordering reports.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_period(hour) -> Column:
    """Morning for hours 5-11, Afternoon 12-16, Evening 17-20, Night otherwise."""
    h = _col(hour)
    return (F.when(h.between(5, 11), "Morning")
            .when(h.between(12, 16), "Afternoon")
            .when(h.between(17, 20), "Evening")
            .otherwise("Night"))


def week_part(ts) -> Column:
    """'weekends' for Saturday and Sunday, 'workdays' otherwise."""
    return F.when(F.weekday(_col(ts)) >= 5, "weekends").otherwise("workdays")


def calendar_columns(ts="order_purchase_timestamp") -> list[Column]:
    """The seven purchase calendar columns of the enriched order table."""
    t = _col(ts)
    return [
        F.to_date(t).alias("purchase_date"),
        F.year(t).alias("purchase_year"),
        F.month(t).alias("purchase_month"),
        F.date_format(t, "MMM-yy").alias("purchase_mmyyyy"),
        F.date_format(t, "EEEE").alias("purchase_day"),
        F.hour(t).alias("purchase_hour"),
        day_period(F.hour(t)).alias("purchase_time"),
    ]


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end`` after truncating both to dates."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def _weekdays_before(day: Column) -> Column:
    # Monday-to-Friday dates from the Monday 1969-12-29 up to, not including, ``day``.
    d = F.unix_date(day) + 3
    return F.floor(d / 7).cast("int") * 5 + F.least(F.pmod(d, F.lit(7)), F.lit(5))


def working_days(start, end) -> Column:
    """Signed Monday-to-Friday count between two dates, without holidays.

    For ``end >= start`` it counts dates d with start <= d < end; otherwise it is minus
    the count of dates with end < d <= start. Null when either side is null.
    """
    a = F.to_date(_col(start))
    b = F.to_date(_col(end))
    forward = _weekdays_before(b) - _weekdays_before(a)
    backward = _weekdays_before(F.date_add(b, 1)) - _weekdays_before(F.date_add(a, 1))
    return F.when(b >= a, forward).otherwise(backward)


def order_by_list(c, values) -> Column:
    """1-based position of a value in a business ordering (weekdays, periods); 0 if absent."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), _col(c)).cast("int")
