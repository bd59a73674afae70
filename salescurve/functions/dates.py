"""Date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    datediff,
    dayofmonth,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    trunc,
    when,
    year,
)

from salescurve.rules import SERIAL_EPOCH

_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def year_first_date(text: Column) -> Column:
    """Parse a year-month-day string with optional zero padding; return null for other input.

    A plain cast would also accept surrounding whitespace, a trailing time, year 0 or a bare year.
    """
    return when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a day/month/year string with optional zero padding; return null for other input."""
    reordered = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_PATTERN), year_first_date(reordered))


def format_day_first_date(date: Column | str) -> Column:
    """Format a date as day/month/year, the format parsed by `day_first_date`."""
    return format_string("%d/%d/%04d", dayofmonth(date), month(date), year(date))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start).cast("long")


def subtract_days(date: Column | str, days: Column) -> Column:
    """Subtract the given number of days from `date`."""
    return date_sub(date, days.cast("int"))


def month_start(timestamp: Column) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour.

    `date_trunc` would convert through the session time zone and shift times in the DST gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def date_serial(date: Column | str) -> Column:
    """Convert a date to its spreadsheet serial number."""
    return days_between(lit(SERIAL_EPOCH), date)


def campaign_day_key(date: Column | str, campaign_id: Column) -> Column:
    """Build the dashboard key by concatenating the date serial and the campaign id.

    For example, 2024-12-21 and campaign 107 give 45647107. The key is null on 64-bit overflow.
    """
    return concat(
        date_serial(date).cast("string"), campaign_id.cast("string")
    ).try_cast("long")
