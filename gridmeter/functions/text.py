"""Text renderings that must match fixed formats.

``python_float_text`` renders a double the way Python's ``repr`` does: the
shortest digits that read back as the same double, positional from 1e-4 up to
1e16 (``-0.0001``, ``1001.5``, ``10000000.0``) and exponent form outside
(``1e-05``, ``1.5e+16``).  The shortest digits are found by trying each
precision of scientific notation and keeping the first that reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` bound once, so a value used many times is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shortest_scientific(v: Column) -> Column:
    """``%.{p}e`` text of ``v`` for the least precision ``p`` that reads back exactly."""
    texts = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), v),
    )
    return F.element_at(F.filter(texts, lambda t: t.cast("double") == v), 1)


def _positional(digits: Column, exponent: Column, sign: Column) -> Column:
    n = F.length(digits)
    one = F.lit(1)
    # exponent >= 0: the point goes after exponent + 1 digits, padding with zeros.
    big = F.when(
        n <= exponent + 1,
        F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - n), F.lit(".0")),
    ).otherwise(F.concat(F.substr(digits, one, exponent + 1), F.lit("."), F.substr(digits, exponent + 2, n)))
    # exponent < 0: "0." then -exponent - 1 zeros, then the digits.
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    mantissa = F.when(n == 1, digits).otherwise(
        F.concat(F.substr(digits, one, one), F.lit("."), F.substr(digits, F.lit(2), n))
    )
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("e-")).otherwise(F.lit("e+")),
        F.when(F.abs(exponent) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exponent).cast("string"),
    )
    return F.concat(
        sign,
        F.when((exponent >= 0) & (exponent < 16), big)
        .when((exponent < 0) & (exponent >= -4), small)
        .otherwise(F.concat(mantissa, exp_text)),
    )


def python_float_text(c) -> Column:
    """Double as Python ``repr`` text; null stays null."""
    v = _col(c)

    def render(sci: Column) -> Column:
        mantissa = F.substring_index(sci, "e", 1)
        parts = F.struct(
            F.when(F.startswith(mantissa, F.lit("-")), F.lit("-")).otherwise(F.lit("")).alias("sign"),
            # Significant digits without the point and without trailing zeros ("1.0" -> "1").
            F.regexp_replace(F.regexp_replace(F.regexp_replace(mantissa, "^-", ""), r"\.", ""), "0+$", "").alias(
                "digits"
            ),
            F.substring_index(sci, "e", -1).cast("int").alias("exponent"),
        )
        return _let(
            parts,
            lambda x: _positional(
                F.when(x["digits"] == "", F.lit("0")).otherwise(x["digits"]), x["exponent"], x["sign"]
            ),
        )

    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .otherwise(_let(_shortest_scientific(v), render))
    )


def two_decimal_text(c) -> Column:
    """Double rounded half-to-even from its exact binary value to two places, as ``%.2f`` does."""
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def hour_text(c) -> Column:
    """Hour instant as ``yyyy-MM-ddTHH:00:00.000Z``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:00:00.000'Z'")
