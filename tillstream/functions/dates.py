"""Date, hour and age helpers.

Dates are in UTC unless a time zone is given. Results never depend on the session time zone.
"""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
    year,
)

from tillstream.functions.values import to_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
UTC_ZONE = "UTC"

_MAX_EPOCH_MS = 100_000 * 365 * DAY_MS
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_day(day: str | date) -> date:
    """Parse ``day``, raising ``ValueError`` unless it is a valid ``yyyy-MM-dd`` date."""
    if not re.fullmatch(_DATE_PATTERN, str(day)):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(str(day))


def previous_day(day: str | date) -> date:
    """Return the calendar day before ``day``."""
    return parse_day(day) - timedelta(days=1)


def day_start_ms(day: str | date) -> int:
    """Return midnight UTC at the start of ``day``, in epoch milliseconds."""
    return (parse_day(day) - date(1970, 1, 1)).days * DAY_MS


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that side unbounded."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        bounds = [parse_day(day) for day in (self.first, self.last) if day is not None]
        if bounds != sorted(bounds):
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def __contains__(self, day: str | None) -> bool:
        if day is None:
            return self.first is None and self.last is None
        return (self.first or day) <= day <= (self.last or day)

    def covers_text(self, text: Column | str) -> Column:
        """Build a range filter on valid timestamp strings that allows Parquet pushdown."""
        start_filter = to_column(text) >= self.first if self.first else lit(True)
        return (
            start_filter & (to_column(text) <= f"{self.last} 23:59:59")
            if self.last
            else start_filter
        )

    def covers_ms(self, ts: Column | str) -> Column:
        """Build a range filter on epoch milliseconds that allows Parquet pushdown."""
        start_filter = (
            to_column(ts) >= day_start_ms(self.first) if self.first else lit(True)
        )
        return (
            start_filter & (to_column(ts) < day_start_ms(self.last) + DAY_MS)
            if self.last
            else start_filter
        )


def floor_ms(ts: Column | str, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``."""
    return to_column(ts) - pmod(ts, lit(interval_ms))


def to_local_ms(ts: Column | str, zone: str) -> Column:
    """Shift epoch milliseconds so their UTC date and hour match the local time in ``zone``.

    Values outside the supported timestamp range are returned unchanged.
    """
    if zone == UTC_ZONE:
        return to_column(ts)
    is_in_range = to_column(ts).between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    local_ms = unix_millis(from_utc_timestamp(timestamp_millis(ts), zone))
    return when(is_in_range, local_ms).otherwise(to_column(ts))


def utc_date(ts: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null on overflow."""
    return date_from_unix_date(floor(to_column(ts) / DAY_MS).try_cast("int"))


def utc_day(ts: Column | str) -> Column:
    """Format epoch milliseconds as a ``yyyy-MM-dd`` UTC date."""
    return utc_date(ts).cast("string")


def format_hour(hour: Column | str) -> Column:
    """Zero-pad an hour to two digits, ``00`` to ``23``."""
    return lpad(to_column(hour).cast("string"), 2, "0")


def utc_hour(ts: Column | str) -> Column:
    """Extract the two-digit UTC hour from epoch milliseconds."""
    return format_hour(floor(pmod(ts, lit(DAY_MS)) / HOUR_MS))


def _parse_date_prefix(text: Column | str, pattern: str) -> Column:
    matches_pattern = to_column(text).rlike(rf"\A{pattern}\z")
    return when(matches_pattern, substring(text, 1, 10).try_cast("date"))


def is_valid_timestamp(text: Column | str) -> Column:
    """Check whether ``text`` is exactly a valid ``yyyy-MM-dd HH:mm:ss`` timestamp; never null."""
    return _parse_date_prefix(text, _TIME_PATTERN).isNotNull()


def extract_day(text: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd`` date from a timestamp string, or null if it is invalid."""
    return when(is_valid_timestamp(text), substring(text, 1, 10))


def extract_hour(text: Column | str) -> Column:
    """Extract the two-digit hour from a timestamp string, or null if it is invalid."""
    return when(is_valid_timestamp(text), substring(text, 12, 2))


def text_ms(text: Column | str) -> Column:
    """Convert a UTC timestamp string to epoch milliseconds, or null if it is invalid."""
    days = unix_date(_parse_date_prefix(text, _TIME_PATTERN)).cast("long")
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("long") for pos in (12, 15, 18)
    )
    return days * DAY_MS + hours * HOUR_MS + minutes * MINUTE_MS + seconds * SECOND_MS


def age_years(birthday: Column | str, on: str | date | None = None) -> Column:
    """Compute age in whole years as of ``on``, which defaults to today.

    Returns null if the birthday is invalid or after that date. In non-leap years, a 29 February
    birthday is treated as 1 March.
    """
    as_of = datetime.now(UTC).date() if on is None else parse_day(on)
    birth_date = _parse_date_prefix(birthday, _DATE_PATTERN)
    is_before_birthday = substring(birthday, 6, 5) > as_of.strftime("%m-%d")
    return when(
        birth_date <= lit(as_of),
        as_of.year - year(birth_date) - is_before_birthday.cast("int"),
    )
