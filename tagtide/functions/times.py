"""Epochs, intervals and time ranges.

All calculations use epoch milliseconds, so results are independent of the session and system
time zones.
"""

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Length of each fixed unit in milliseconds, and of each calendar unit in months.
UNIT_MILLIS = {"ms": 1, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY, "w": 7 * DAY}
UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}

# Epochs of this magnitude and above are milliseconds, smaller ones seconds; 13 digits at most.
FIRST_MILLIS_EPOCH = 10**10
LARGEST_EPOCH = 10**13 - 1

# Sentinel for unbounded ranges: far beyond any real data, but still a valid timestamp.
MAX_ABS_EPOCH_MS = 10**15

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

TimeLike = datetime | int | str

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DURATION = re.compile(rf"([0-9]+)({'|'.join(UNIT_MILLIS)})")


def duration_ms(text: str) -> int:
    """Parse a duration such as ``"90m"`` or ``"6h"`` into milliseconds."""
    match = _DURATION.fullmatch(text) if isinstance(text, str) else None
    if not match:
        raise ValueError(f"not a duration such as 30s, 10m, 6h or 1d: {text!r}")
    return int(match[1]) * UNIT_MILLIS[match[2]]


def epoch_ms(moment: TimeLike, now_ms: int | None = None) -> int:
    """Convert a datetime, epoch, ISO string, ``"now"`` or e.g. ``"2h-ago"`` to epoch milliseconds.

    Naive times are treated as UTC. Relative times are resolved against ``now_ms``, which defaults
    to the current time.
    """
    if isinstance(moment, datetime):
        aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
        return (aware - _UNIX_EPOCH) // timedelta(milliseconds=1)
    if isinstance(moment, int):
        return moment if abs(moment) >= FIRST_MILLIS_EPOCH else moment * SECOND
    if not isinstance(moment, str):
        raise ValueError(f"not a time: {moment!r}")
    if moment == "now":
        return epoch_ms(datetime.now(UTC)) if now_ms is None else now_ms
    if moment.endswith("-ago"):
        return epoch_ms("now", now_ms) - duration_ms(moment.removesuffix("-ago"))
    if re.fullmatch(r"-?[0-9]+", moment):
        return epoch_ms(int(moment))
    return epoch_ms(datetime.fromisoformat(moment))


def timestamp_literal(moment: TimeLike) -> Column:
    """Convert ``moment`` to a timestamp literal."""
    return timestamp_millis(lit(epoch_ms(moment)))


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds."""

    start_ms: int
    end_ms: int

    @classmethod
    def of(
        cls, start: TimeLike | None, end: TimeLike | None, now: TimeLike = "now"
    ) -> "TimeRange":
        """Resolve both bounds against the same value of ``now``; None means unbounded."""
        now_ms = epoch_ms(now)
        return cls(
            -MAX_ABS_EPOCH_MS if start is None else epoch_ms(start, now_ms),
            MAX_ABS_EPOCH_MS if end is None else epoch_ms(end, now_ms),
        )

    @property
    def start(self) -> Column:
        return timestamp_millis(lit(self.start_ms))

    @property
    def end(self) -> Column:
        return timestamp_millis(lit(self.end_ms))

    def contains(self, ts: str = "ts") -> Column:
        """Return a range predicate on column ``ts`` that can be pushed down to Parquet scans."""
        return col(ts).between(self.start, self.end)

    def count_at_most(self, interval: "Interval") -> int:
        """Return an upper bound on the number of buckets that overlap the range."""
        min_bucket_ms = interval.millis or interval.months * 28 * DAY
        return (self.end_ms - self.start_ms) // min_bucket_ms + 2


@dataclass(frozen=True)
class Interval:
    """A bucket width: a fixed duration aligned to the Unix epoch, or whole calendar months."""

    millis: int = 0
    months: int = 0

    @classmethod
    def parse(cls, text: str) -> "Interval":
        """Parse a duration such as ``"6h"``, or ``"month"``, ``"quarter"`` or ``"year"``."""
        if text in UNIT_MONTHS:
            return cls(months=UNIT_MONTHS[text])
        if duration_ms(text) == 0:
            raise ValueError("an interval must be longer than zero")
        return cls(millis=duration_ms(text))

    def index(self, ts: Column | str) -> Column:
        """Return the index of the bucket containing ``ts``; adjacent buckets differ by one."""
        if self.months:
            return floor(month_index(ts) / self.months)
        return floor(unix_millis(ts) / self.millis)

    def start(self, index: Column) -> Column:
        """Return the start timestamp of the bucket at ``index``."""
        if self.months:
            return month_start(index * self.months)
        return timestamp_millis(index * self.millis)


def floor_time(ts: Column | str, interval: str) -> Column:
    """Floor ``ts`` to the start of its bucket."""
    width = Interval.parse(interval)
    return width.start(width.index(ts))


def hour_index(ts: Column | str = "ts") -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return Interval(HOUR).index(ts)


def hour_of_day(ts: Column | str = "ts") -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(hour_index(ts), lit(24)).cast("int")


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(Interval(DAY).index(ts).cast("int"))


def day_number(text: str) -> int:
    """Convert a partition directory's date to days since the Unix epoch; supports any year."""
    return int(np.datetime64(text, "D").astype(int))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_millis(unix_date(day).cast("bigint") * DAY)


def month_index(ts: Column | str = "ts") -> Column:
    """Return the number of whole UTC months since year 0."""
    day = utc_day(ts)
    return year(day) * 12 + month(day) - 1


def month_start(index: Column) -> Column:
    """Return the start timestamp of the month at ``index``; the inverse of :func:`month_index`."""
    return day_start(make_date(floor(index / 12), pmod(index, lit(12)) + 1, lit(1)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def is_epoch(epoch: Column) -> Column:
    """Check that an integer is non-null and has at most 13 digits."""
    return epoch.isNotNull() & epoch.between(-LARGEST_EPOCH, LARGEST_EPOCH)


def from_epoch(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null if out of range."""
    millis = when(F.abs(epoch) >= FIRST_MILLIS_EPOCH, epoch).otherwise(epoch * SECOND)
    return when(is_epoch(epoch), timestamp_millis(millis))


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a naive time string as UTC, returning null if it does not match ``time_format``."""
    return try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))


def as_point_time(
    column: Column, data_type: DataType, time_format: str = TIME_FORMAT
) -> Column:
    """Convert a time column to a timestamp floored to milliseconds; naive times are read as UTC."""
    match data_type:
        case TimestampType():
            ts = column
        case TimestampNTZType():
            since_epoch = column - lit("1970-01-01").cast("timestamp_ntz")
            ts = timestamp_seconds(since_epoch.cast("decimal(20,6)"))
        case DateType():
            ts = day_start(column)
        case IntegralType():
            ts = from_epoch(column.cast("bigint"))
        case StringType():
            ts = parse_time(column, time_format)
        case _:
            raise ValueError(
                f"a column of type {data_type.simpleString()} holds no times"
            )
    return timestamp_millis(unix_millis(ts))
