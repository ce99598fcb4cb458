"""Wall-clock times without zone.

Order and review times are local clock readings stored as text. They are parsed
into TIMESTAMP_NTZ values and differences are computed from calendar dates and
times of day, so results never depend on the session time zone or on daylight
saving gaps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.common import as_col

# yyyy-MM-dd HH:mm:ss, nothing before or after.
WALL_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
SECONDS_PER_DAY = 86400


# Start and length of year, month, day, hour, minute and second in that layout.
_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))


def try_parse_wall_clock(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss text to TIMESTAMP_NTZ; NULL for any other text or an
    impossible date. One regex match validates the fixed-width layout, so the
    fields are plain substrings."""
    c = as_col(c)
    parts = [F.substring(c, start, length).try_cast("int") for start, length in _FIELDS]
    return F.when(c.rlike(WALL_CLOCK), F.try_make_timestamp_ntz(*parts))


def parse_wall_clock_strict(c: Column | str, label: str) -> Column:
    """Parse like try_parse_wall_clock, but fail the job on non-empty text that
    does not parse. NULL and empty text give NULL."""
    c = as_col(c)
    parsed = try_parse_wall_clock(c)
    bad = c.isNotNull() & (c != "") & parsed.isNull()
    message = F.concat(F.lit(f"unparseable {label}: '"), c, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def valid_wall_clock(c: Column | str, label: str) -> Column:
    """True, or the failure of the job on text that does not parse. For use in a
    filter: Spark leaves out unused columns, and their errors with them, but no filter."""
    c = as_col(c)
    message = F.concat(F.lit(f"unparseable {label}: '"), c, F.lit("'"))
    return F.when(try_parse_wall_clock(c).isNull(), F.raise_error(message).cast("boolean")).otherwise(True)


def _second_of_day(t: Column) -> Column:
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from start to end (decimal, microseconds kept); negative if end is earlier."""
    start, end = as_col(start), as_col(end)
    days = F.datediff(end.cast("date"), start.cast("date")).cast("decimal(20,6)")
    return days * SECONDS_PER_DAY + _second_of_day(end) - _second_of_day(start)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days, truncated toward zero (23:00 to 01:00 is 0)."""
    return (elapsed_seconds(start, end) / SECONDS_PER_DAY).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    return (elapsed_seconds(start, end) / 3600).cast("double")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Difference of calendar dates, ignoring the time of day."""
    return F.datediff(as_col(end).cast("date"), as_col(start).cast("date"))


def year_month(ts: Column | str) -> Column:
    """yyyy-MM of a parsed wall-clock time."""
    ts = as_col(ts)
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_index(ym: Column | str) -> Column:
    """yyyy-MM text to a running month number, for calendar month arithmetic."""
    ym = as_col(ym)
    return F.substring(ym, 1, 4).try_cast("int") * 12 + F.substring(ym, 6, 2).try_cast("int") - 1


def wall_clock_literal(value: datetime) -> Column:
    """A fixed wall-clock time as a TIMESTAMP_NTZ literal, independent of any zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
