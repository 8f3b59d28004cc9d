"""Date and time expressions.

Times are wall-clock `timestamp_ntz` values. Nothing here converts to a time-zone-aware timestamp, as `date_trunc` and
`timestampdiff` would, so results are independent of the session time zone and daylight saving time.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names in `day_of_week` order, and the `day_type` labels.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DAY_TYPES = ("Weekday", "Weekend")
# First and last hour of each rush period, inclusive.
MORNING_RUSH = (7, 9)
EVENING_RUSH = (17, 19)


def months_before(day: date, months: int) -> date:
    """Subtract `months` months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def is_recent(date_col: str, as_of: date, months: int) -> Column:
    """Return true for dates on or after `as_of` minus `months` months. There is no upper bound."""
    return F.col(date_col) >= F.lit(months_before(as_of, months))


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of the month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return F.add_months(F.lit(date(1970, 1, 1)), index)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.col(timestamp_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def day_name(weekday: Column | str) -> Column:
    """Return the English name for a `day_of_week` number."""
    return F.get(F.lit(list(DAY_NAMES)), weekday)


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(date_col) >= 5


def day_type(date_col: Column | str) -> Column:
    """Classify a date as 'Weekday' or 'Weekend'."""
    weekday, weekend = DAY_TYPES
    return F.when(is_weekend(date_col), weekend).otherwise(weekday)


def is_morning_rush(timestamp_col: Column | str) -> Column:
    """Return true if the hour is within `MORNING_RUSH`, on any day of the week."""
    return F.hour(timestamp_col).between(*MORNING_RUSH)


def is_evening_rush(timestamp_col: Column | str) -> Column:
    """Return true if the hour is within `EVENING_RUSH`, on any day of the week."""
    return F.hour(timestamp_col).between(*EVENING_RUSH)


def time_period(timestamp_col: Column | str) -> Column:
    """Classify a timestamp as 'Morning Rush', 'Evening Rush' or 'Off Peak'."""
    return (
        F.when(is_morning_rush(timestamp_col), "Morning Rush")
        .when(is_evening_rush(timestamp_col), "Evening Rush")
        .otherwise("Off Peak")
    )


def elapsed(start_col: str, end_col: str) -> Column:
    """Return the interval from `start_col` to `end_col`."""
    return F.col(end_col) - F.col(start_col)


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for comparison with `elapsed`."""
    return F.make_dt_interval(secs=F.lit(seconds))


def whole_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncating the fractional part."""
    return interval.cast("bigint")


def exact_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return interval.cast("decimal(18,6)")
