"""Date parsing and calendar helpers. All are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.text import trim_whitespace, extract_full_match

# Start and end dates, both inclusive.
DateRange = tuple[date, date]
# A single range or a sorted list of ranges.
DateRanges = DateRange | list[DateRange]
EMPTY_DATE_RANGE: DateRange = (date.max, date.min)

_MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_LONG_FORM_DATE = (
    r"(?U)^\s*+\S++\s++([0-9]{1,2})\s++([A-Za-z]++)\s++(?!0000)([0-9]{4})\s*+\z"
)
_MONTH_DAY = r"^[0-9]{1,2}-[0-9]{1,2}\z"
_LEAP_YEAR = "2000"


def iso_date(text: Column | str) -> Column:
    """Parse a date from a string such as "2025-03-28" or "2025-03-28 17:05:00"."""
    return extract_full_match(text, _ISO_DATE).try_cast("date")


def spelled_date(text: Column | str) -> Column:
    """Parse a long-form date such as "Friday 28 March 2025". The weekday is not validated."""
    day, month_name, year = (
        F.regexp_extract(text, _LONG_FORM_DATE, group) for group in (1, 2, 3)
    )
    # An unknown month name maps to 0, so the date cast returns null.
    month = F.find_in_set(F.lower(month_name), F.lit(_MONTH_NAMES))
    return F.concat_ws("-", year, month.cast("string"), day).try_cast("date")


def month_day(date_column: Column) -> Column:
    """Format a date as "MM-dd", e.g. "03-28"."""
    return F.right(date_column.cast("string"), F.lit(5))


def label_month_day(header: Column | str) -> Column:
    """Parse a column header such as "(3-8)" into "03-08". Return null if it is not a valid month and day."""
    label = trim_whitespace(F.translate(header, "%()", ""))
    leap_year_date = F.concat(F.lit(f"{_LEAP_YEAR}-"), label).try_cast("date")
    return F.when(label.rlike(_MONTH_DAY), month_day(leap_year_date))


def resolve_month_day(month_and_day: Column, anchor: Column, max_days: int) -> Column:
    """Resolve "MM-dd" to a date within `max_days` of `anchor`, inferring the year."""
    month, day = (F.substring(month_and_day, start, 2).cast("int") for start in (1, 4))
    candidates = (
        F.try_make_timestamp_ntz(
            F.year(anchor) + offset, month, day, F.lit(0), F.lit(0), F.lit(0)
        ).cast("date")
        for offset in (0, -1, 1)
    )
    return F.coalesce(
        *(F.when(F.abs(F.datediff(dt, anchor)) <= max_days, dt) for dt in candidates)
    )


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or null (no rows when exploded) if `start` is later."""
    return F.when(start <= end, F.sequence(start, end))


def date_literal(value: date) -> Column:
    """Create a date literal. Unlike `lit`, this supports years before 1000, which typos can produce."""
    return F.lit(value.isoformat()).cast("date")


def as_date_ranges(ranges: DateRanges) -> list[DateRange]:
    return ranges if isinstance(ranges, list) else [ranges]


def in_date_ranges(column: str, ranges: DateRanges) -> Column:
    """Check whether a date or timestamp is in any of the ranges, using a predicate that supports file skipping."""
    clauses = (
        f"{column} >= DATE '{start}' AND {column} < DATE '{end}' + 1"
        for start, end in as_date_ranges(ranges)
    )
    return F.expr(" OR ".join(clauses))


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a `timestamp_ntz` value."""
    return F.call_function(
        "div", timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'"), F.lit(interval)
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` value to the hour."""
    day = timestamp.cast("date")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.hour(timestamp), F.lit(0), F.lit(0)
    )


def utc_now() -> Column:
    """Return the current UTC time as a `timestamp_ntz` literal, matching the store's timestamp convention."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
