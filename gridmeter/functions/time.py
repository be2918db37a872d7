"""Time expressions.  They assume a UTC session (see :mod:`gridmeter.session`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A whole date and a time of at least hours and minutes; the cast alone takes "12:30" for today.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """ISO 8601 date and time, with ``Z`` or a ``+hh:mm`` offset, as a UTC instant; other text gives null."""
    text = _col(c)
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def floor_hour(c) -> Column:
    """Instant floored to its UTC hour."""
    return F.date_trunc("hour", _col(c))


def ceil_hour(c) -> Column:
    """Instant rounded up to the hour; an exact hour stays as it is."""
    t = _col(c)
    return F.date_trunc("hour", t + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))


def epoch_seconds(c) -> Column:
    """Whole epoch seconds, floored."""
    return F.unix_seconds(_col(c))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, to the microsecond, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_day(c) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(c))
