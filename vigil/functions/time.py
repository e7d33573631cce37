"""Calendar and clock parts used by scheduling rules, labels and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def second_of_day(ts: Column) -> Column:
    """Seconds since midnight, fractions dropped."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("int")


def epoch_seconds(ts_name: str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, rounded down, reading a wall-clock
    timestamp as UTC whatever the session time zone."""
    return F.floor(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, CAST(`{ts_name}` AS TIMESTAMP_NTZ))") / F.lit(1_000_000).cast("decimal(7,0)"))


def iso_weekday(ts: Column) -> Column:
    """Monday 1 to Sunday 7 (``dayofweek`` starts at Sunday instead)."""
    return F.weekday(ts) + 1


def hhmm(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def seconds_to_hhmm(seconds: Column) -> Column:
    """Seconds after midnight as zero-padded 'HH:mm'."""
    return F.format_string("%02d:%02d", (seconds / 3600).cast("int"),
                           ((seconds % 3600) / 60).cast("int"))


def time_label(ts: Column) -> Column:
    """The date alone when hour and minute are both 0 (whatever the seconds),
    otherwise date and time to the minute."""
    at_midnight = (F.hour(ts) == 0) & (F.minute(ts) == 0)
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
             .when(at_midnight, F.date_format(ts, "yyyy-MM-dd"))
             .otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm")))


def expand_date_tokens(template: Column, day: Column) -> Column:
    """Replace, in this order, YYYY by the calendar year, MM and DD by the
    zero-padded month and day, and WW by the unpadded ISO week number."""
    out = F.replace(template, F.lit("YYYY"), F.date_format(day, "yyyy"))
    out = F.replace(out, F.lit("MM"), F.date_format(day, "MM"))
    out = F.replace(out, F.lit("DD"), F.date_format(day, "dd"))
    return F.replace(out, F.lit("WW"), F.weekofyear(day).cast("string"))


def calendar_match(ts: Column, days: Column, weekdays: Column, mode: str = "any") -> Column:
    """Whether a time falls on listed month days or ISO weekdays.

    ``days`` and ``weekdays`` are integer arrays.  ``any``: on either list.
    ``all``: on every non-empty list.  Two empty lists match everything.
    """
    on_day = F.array_contains(days, F.dayofmonth(ts))
    on_weekday = F.array_contains(weekdays, iso_weekday(ts))
    no_days = F.size(days) == 0
    no_weekdays = F.size(weekdays) == 0
    if mode == "any":
        return (no_days & no_weekdays) | on_day | on_weekday
    if mode == "all":
        return (no_days | on_day) & (no_weekdays | on_weekday)
    raise ValueError(f"unknown calendar mode {mode!r}")


def within_hours(ts: Column, start_second: int = 6 * 3600, end_second: int = 23 * 3600) -> Column:
    """Time of day in [start, end); sub-second precision counts, so
    05:59:59.999999 is before 06:00 and 23:00:00 is outside."""
    of_day = F.date_format(ts, "HH:mm:ss.SSSSSS")
    return ((of_day >= F.lit(_clock_text(start_second)))
            & (of_day < F.lit(_clock_text(end_second))))


def _clock_text(second: int) -> str:
    return f"{second // 3600:02d}:{second % 3600 // 60:02d}:{second % 60:02d}.000000"


def wall_clock(value) -> Column:
    """A wall-clock literal (no time zone), independent of the session's
    and the Python process's time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def literal_for(value, data_type) -> Column:
    """A literal of ``value`` typed like a column of ``data_type``.  Wall-clock
    timestamps get a zone-free literal, so comparing them never shifts by the
    session's or the process's time zone."""
    if isinstance(data_type, TimestampNTZType) and value is not None:
        return wall_clock(value)
    return F.lit(value)
