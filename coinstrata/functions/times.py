"""Date and timestamp parsing and formatting, always in UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Accepted formats. Spark's own casts also accept a bare year or a date with trailing text.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_TIMESTAMP_PREFIX_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
)
_ZONED_TIMESTAMP_PATTERN = _TIMESTAMP_PREFIX_PATTERN + r"(?:Z|[+-]\d{2}:\d{2})\z"
_NAIVE_TIMESTAMP_PATTERN = _TIMESTAMP_PREFIX_PATTERN + r"\z"


def readable_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-M-D`` date with optional zero padding; null for any other string."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def date_string_variants(day: date) -> list[str]:
    """Return every string that ``readable_date`` parses as this date."""
    months, days = ({f"{part}", f"{part:02}"} for part in (day.month, day.day))
    return sorted(
        f"{day.year:04}-{month}-{day_str}" for month in months for day_str in days
    )


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the date range {start} to {end} is empty")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def date_literal(day: date) -> Column:
    """Build a date literal from a string, because ``lit`` mishandles dates before 1583."""
    return F.lit(day.isoformat()).cast("date")


def is_in_dates(date_col: ColumnOrName, dates: Iterable[date | None]) -> Column:
    """Check whether a date column is in ``dates``, where None matches null. Never returns null."""
    text = F.coalesce(as_column(date_col).cast("string"), F.lit(""))
    return text.isin([day.isoformat() if day else "" for day in dates])


def readable_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, as UTC unless it has an offset; null for any other string."""
    text = as_column(text)
    zoned = F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text).when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
    )
    return zoned.try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def partition_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date clamped to years 1-9999, so out-of-range values still get a partition."""
    return F.greatest(
        date_literal(date.min), F.least(date_literal(date.max), utc_date(timestamp))
    )


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC interval of length ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _format_utc_seconds(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DD hh:mm:ss``, avoiding ``date_format``, which uses the session zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss.ffffffZ``, omitting the fraction when it is zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    iso_seconds = F.translate(_format_utc_seconds(timestamp), " ", "T")
    return F.when(
        micros.isNotNull(),
        F.concat(F.concat_ws(".", iso_seconds, fraction), F.lit("Z")),
    )


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYYMMDDThhmmssZ``, truncating fractional seconds."""
    return F.concat(F.translate(_format_utc_seconds(timestamp), " -:", "T"), F.lit("Z"))
