"""Column expressions shared by the operators; all evaluate inside the JVM."""

from gridmeter.functions.text import hour_text, python_float_text, two_decimal_text
from gridmeter.functions.time import (
    ceil_hour,
    epoch_seconds,
    floor_hour,
    parse_instant,
    seconds_between,
    utc_day,
)

__all__ = [
    "ceil_hour",
    "epoch_seconds",
    "floor_hour",
    "hour_text",
    "parse_instant",
    "python_float_text",
    "seconds_between",
    "two_decimal_text",
    "utc_day",
]
