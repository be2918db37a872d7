"""Fixed text renderings of numbers and hours."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gridmeter.functions import hour_text, python_float_text, two_decimal_text

FIXED = [-0.0001, 1001.5, 1e7, 1e-5, 1.5e16, 0.001, 0.0005, 1000.0000001, 2.5e-7, 1e22, 5e-324, -0.0, 0.0, 12345678.9]


def _render(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_fixed_values_render_like_python(spark):
    assert _render(spark, FIXED, python_float_text) == [repr(v) for v in FIXED]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e15, max_value=1e15, allow_nan=False), min_size=1, max_size=200))
def test_random_values_render_like_python(spark, values):
    assert _render(spark, values, python_float_text) == [repr(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e5, max_value=1e5, allow_nan=False), min_size=1, max_size=200))
def test_two_decimals_round_the_exact_value(spark, values):
    assert _render(spark, values, two_decimal_text) == ["%.2f" % v for v in values]


def test_hour_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 1, 5, 0),)], "h timestamp")
    assert df.select(hour_text("h")).first()[0] == "2026-04-01T05:00:00.000Z"
