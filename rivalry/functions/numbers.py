"""Numeric expressions: lenient parsing of uploaded cells and the output rounding.

Spark's casts accept forms such as ``1d`` and reject ``68.0`` as a long, so text
is first matched against a plain decimal pattern and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivalry.functions.text import strip_ws

# optional sign, digits with an optional fraction or a leading point, optional exponent
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(text: Column) -> Column:
    """Finite double for decimal text after trimming white space, else null."""
    t = strip_ws(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def lenient_integral(text: Column) -> Column:
    """``lenient_double`` restricted to whole numbers (``68.0`` is 68)."""
    value = lenient_double(text)
    return F.when(value == F.rint(value), value)


def lenient_id(text: Column) -> Column:
    """A whole number as an exact bigint, read through decimals so that no two ids merge; null beyond the bigint range."""
    return F.when(lenient_integral(text).isNotNull(), strip_ws(text).try_cast("decimal(38,10)").try_cast("bigint"))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null."""
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def round_half_even_2(c: Column) -> Column:
    """Round to 2 decimals as the nearest integer of ``x * 100`` in double precision, ties to even."""
    return F.rint(c * 100.0) / 100.0


def rank_key(c: Column) -> Column:
    """Rating rounded to 9 decimals, the sort key that makes bit-level ties compare equal."""
    return F.round(c, 9)
