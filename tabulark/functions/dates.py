"""Strict date parsing and time-of-day helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive hour range for each part of the day. Hour 0 is not in any range.
TIME_RANGES = {
    "midnight": (1, 6),
    "morning": (7, 12),
    "afternoon": (13, 18),
    "evening": (19, 23),
}

# Reject year 0000: Spark accepts it, but it is a placeholder in exports and not a valid calendar year.
_YEAR = r"(?!0000)\d{4}"


def parse_timestamp(text: Column) -> Column:
    """Strictly parse `yyyy-MM-ddTHH:mm:ss` as a `timestamp_ntz`; return null if malformed or invalid."""
    return F.when(
        text.rlike(rf"^{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd` as a date; return null if malformed or invalid."""
    return F.when(text.rlike(rf"^{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Strictly parse `MM/yyyy` as the first day of that month; return null if malformed or invalid."""
    first_day = F.concat_ws("-", text.substr(4, 4), text.substr(1, 2), F.lit("01"))
    return F.when(text.rlike(rf"^\d\d/{_YEAR}\z"), first_day.try_cast("date"))


def time_of_day(timestamp: Column) -> Column:
    """Extract `HH:mm:ss` as a substring, because `date_format` shifts times that fall in a daylight saving gap."""
    return timestamp.cast("string").substr(12, 8)


def time_range(timestamp: Column, include_hour_zero: bool = False) -> Column:
    """Bucket a timestamp into `TIME_RANGES`. Hour 0 maps to null, or to midnight if `include_hour_zero` is set."""
    hour = (
        F.greatest(F.hour(timestamp), F.lit(1))
        if include_hour_zero
        else F.hour(timestamp)
    )
    labels = (
        F.when(hour.between(first, last), name)
        for name, (first, last) in TIME_RANGES.items()
    )
    return F.when(timestamp.isNotNull(), F.coalesce(*labels))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two `timestamp_ntz` columns in whole seconds."""
    return (end - start).cast("long")
