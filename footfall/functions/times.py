"""Time expressions on naive timestamps (TIMESTAMP_NTZ).

Log times carry no zone, so every label here is a naive timestamp and no
session time zone ever applies. Labels are built from the date and clock
fields plus day-time intervals, the only arithmetic on TIMESTAMP_NTZ that is
free of the session zone: ``date_trunc`` turns the value into a zoned
timestamp, and ``timestampadd`` / ``timestampdiff`` shift times that fall in
the zone's daylight-saving gap.

Two alignments exist:

- ``nearest`` (the default): a bucket of width ``w`` is labelled with the
  nearest multiple of ``w`` from midnight, halves up. Hour ``H`` holds
  ``[H-30min, H+30min)``. Days are derived from hour labels (day ``D`` holds
  hour labels ``D-1 12:00`` .. ``D 11:00``) and months from day labels.
- ``floor``: calendar buckets; ``10:59:59`` is in hour ``10:00``.

Rollups of different alignments must never be merged together.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The only accepted layout of a log time: date, one space, time, all fields
# two digits except the four-digit year.
LOG_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


class Alignment(str, Enum):
    """How request times map to bucket labels."""

    NEAREST = "nearest"
    FLOOR = "floor"


def parse_log_time(date: Column, time: Column) -> Column:
    """``date + ' ' + time`` as TIMESTAMP_NTZ, or null when it is not exactly
    ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time."""
    text = F.concat(date, F.lit(" "), time)
    return F.when(text.rlike(LOG_TIME_TEXT), text.try_cast("timestamp_ntz"))


def midnight(ts: Column) -> Column:
    """Midnight at the start of the timestamp's date."""
    return ts.cast("date").cast("timestamp_ntz")


def second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def plus_seconds(ts: Column, seconds) -> Column:
    """``ts`` moved by a number of seconds, as naive wall-clock arithmetic.

    Adding a day-time interval to a naive timestamp involves no zone, unlike
    ``timestampadd``, which moves labels in the daylight-saving gap of the
    session zone.
    """
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def plus_hours(ts: Column, hours: int) -> Column:
    return plus_seconds(ts, hours * 3600)


def plus_days(ts: Column, days: int) -> Column:
    return plus_seconds(ts, days * SECONDS_PER_DAY)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to the naive time, from its date and clock fields."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * SECONDS_PER_DAY + second_of_day(ts)


def round_to_width(ts: Column, width_seconds: int) -> Column:
    """Nearest multiple of ``width_seconds`` counted from midnight, halves up.

    The width must divide a day. With a width of a day the label is the
    nearest midnight.
    """
    _check_width(width_seconds)
    half = width_seconds // 2
    steps = F.floor((second_of_day(ts) + F.lit(half)) / F.lit(width_seconds))
    return plus_seconds(midnight(ts), steps * width_seconds)


def floor_to_width(ts: Column, width_seconds: int) -> Column:
    """Largest multiple of ``width_seconds`` from midnight not after ``ts``."""
    _check_width(width_seconds)
    steps = F.floor(second_of_day(ts) / F.lit(width_seconds))
    return plus_seconds(midnight(ts), steps * width_seconds)


def _check_width(width_seconds: int) -> None:
    if width_seconds <= 0 or SECONDS_PER_DAY % width_seconds:
        raise ValueError(f"bucket width must divide a day, got {width_seconds}s")


def hour_label(ts: Column, align: Alignment | str = Alignment.NEAREST) -> Column:
    """Hour bucket of a request time."""
    if Alignment(align) is Alignment.NEAREST:
        return round_to_width(ts, 3600)
    return floor_to_width(ts, 3600)


def day_from_hour(hour: Column, align: Alignment | str = Alignment.NEAREST) -> Column:
    """Day label derived from an hour label (never from the raw time)."""
    if Alignment(align) is Alignment.NEAREST:
        return round_to_width(hour, SECONDS_PER_DAY)
    return midnight(hour)


def month_from_day(day: Column) -> Column:
    """Midnight of the first day of the day label's month."""
    return F.trunc(day.cast("date"), "MM").cast("timestamp_ntz")


def week_from_day(day: Column) -> Column:
    """Monday on or before the day label, at midnight."""
    return F.trunc(day.cast("date"), "week").cast("timestamp_ntz")


def bucket_labels(ts: Column, align: Alignment | str = Alignment.NEAREST) -> dict[str, Column]:
    """Hour, day and month labels of a request time, chained as the rollups are."""
    hour = hour_label(ts, align)
    day = day_from_hour(hour, align)
    return {"hour": hour, "day": day, "month": month_from_day(day)}


def epoch_millis(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00 to the naive time, read as UTC."""
    return epoch_seconds(ts) * F.lit(1000)


BOUND_FORMAT = "%Y-%m-%d %H:%M"


def parse_bound(text: str) -> _dt.datetime:
    """A range bound typed as ``YYYY-MM-DD HH:MM``, as a naive datetime."""
    return _dt.datetime.strptime(text.strip(), BOUND_FORMAT)


def bound_literal(text: str | _dt.datetime) -> Column:
    """A range bound as a TIMESTAMP_NTZ literal, independent of the session zone."""
    if isinstance(text, _dt.datetime):
        value = text
    else:
        value = parse_bound(text)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of bucket labels, ``start <= label <= end``."""

    start: _dt.datetime
    end: _dt.datetime

    @classmethod
    def of(cls, start: str | _dt.datetime, end: str | _dt.datetime) -> "TimeRange":
        s = start if isinstance(start, _dt.datetime) else parse_bound(start)
        e = end if isinstance(end, _dt.datetime) else parse_bound(end)
        return cls(s, e)

    @property
    def span(self) -> _dt.timedelta:
        return self.end - self.start

    @property
    def reversed(self) -> bool:
        return self.end < self.start

    def contains(self, label: Column) -> Column:
        return label.between(bound_literal(self.start), bound_literal(self.end))
