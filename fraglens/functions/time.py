"""Time expressions that do not depend on the session time zone.

Timestamps are instants.  Day and minute boundaries are taken in UTC from the
instant's microseconds since the epoch, so results are identical whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Accepted wire shape of event_time: ISO-8601 date, 'T', time with 0-6 fraction
# digits, then zone Z, +HH:MM or +HHMM (either sign).
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$"

# Parse pattern covering every fraction width and both offset spellings.
EVENT_TIME_PATTERN = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S][XXX][XX]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def truncate_micros(ts: Column | str, unit_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``unit_micros`` since the epoch (UTC aligned)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)).cast("long") * F.lit(unit_micros))


def utc_minute(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC minute."""
    return truncate_micros(ts, MICROS_PER_MINUTE)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, microsecond fraction kept; may be negative."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def day_start(day: dt.date) -> Column:
    """The UTC instant at which ``day`` starts, as a timestamp literal."""
    return F.timestamp_micros(F.lit(day.toordinal() - dt.date(1970, 1, 1).toordinal()) * F.lit(MICROS_PER_DAY))


def in_utc_day(ts: Column | str, day: dt.date) -> Column:
    """True when ``ts`` falls within UTC ``day``.  A range predicate, so it reaches the scan."""
    start = day_start(day)
    end = day_start(day + dt.timedelta(days=1))
    return (_col(ts) >= start) & (_col(ts) < end)


def parse_event_time(text: Column | str) -> Column:
    """Parse wire ``event_time`` text to the instant it denotes.

    Returns NULL unless the text has the accepted ISO-8601 shape and denotes a
    real calendar instant (``0000-00-00`` or ``2026-02-30`` give NULL).
    """
    t = _col(text)
    return F.when(
        t.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(t, F.lit(EVENT_TIME_PATTERN)),
    )


def iso_utc_text(ts: Column | str) -> Column:
    """Format an instant as ``yyyy-MM-dd'T'HH:mm:ss.ffffff'Z'`` in UTC (six fraction digits)."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    hours = F.floor(of_day / F.lit(3_600 * MICROS_PER_SECOND))
    minutes = F.floor(of_day / F.lit(MICROS_PER_MINUTE)) % 60
    seconds = F.floor(of_day / F.lit(MICROS_PER_SECOND)) % 60
    fraction = of_day % F.lit(MICROS_PER_SECOND)
    return F.when(
        micros.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit("T"),
            F.lpad(hours.cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(minutes.cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(seconds.cast("string"), 2, "0"),
            F.lit("."),
            F.lpad(fraction.cast("string"), 6, "0"),
            F.lit("Z"),
        ),
    )


def yesterday_utc(today: dt.date | None = None) -> dt.date:
    """The previous UTC day, resolved once per run so every scan agrees on it."""
    if today is None:
        today = dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=1)


def resolve_day(day: dt.date | str | None = None, today: dt.date | None = None) -> dt.date:
    """An explicit day (date or ``YYYY-MM-DD``), otherwise yesterday in UTC."""
    if day is None:
        return yesterday_utc(today)
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    return day


def run_timestamp(now: dt.datetime | None = None) -> Column:
    """A fixed timestamp literal for processing-time stamps.

    One literal per run keeps ``last_updated``/``event_received`` identical when a
    plan is evaluated more than once (count, then write, then read back).
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = now - epoch
    micros = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
