"""Token parsing and rounding as column expressions.

Everything here is built from Spark's own expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric token: optional sign, digits with at most one decimal point, and
# an optional exponent. Anything else (empty, "n/a", "--", "inf") is not a
# number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer token: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Veltkamp splitter for IEEE doubles: 2**27 + 1.
_SPLITTER = 134217729.0
# Beyond 2**52 every double is an integer, so there is nothing to round.
_INTEGRAL = 4503599627370496.0


def is_number(token: Column) -> Column:
    return token.rlike(NUMBER_PATTERN)


def is_integer(token: Column) -> Column:
    return token.rlike(INTEGER_PATTERN)


def parse_number(token: Column) -> Column:
    """The double value of a numeric token; null for any other token."""
    return F.when(is_number(token), token.try_cast("double"))


def parse_integer(token: Column) -> Column:
    """The BIGINT value of an integer token; null for any other token."""
    return F.when(is_integer(token), token.try_cast("bigint"))


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, on its exact value.

    This is the rule of Python's ``round(x, digits)``: the exact binary value
    of ``x`` decides, so 0.075 (stored just below 0.075) rounds to 0.07 while
    0.125 (stored exactly) rounds to 0.12. Spark's ``round``/``bround`` first
    turn the double into its shortest decimal text and would give 0.08.

    ``x * 10**digits`` is formed exactly as ``y + err`` with Dekker's
    error-free product (``x`` split in two 26-bit halves); the sign of
    ``(y - floor(y) - 0.5) + err`` then says whether the exact scaled value
    lies below, above or on the midpoint between its two integer neighbours.

    A lambda holds the steps, so that the whole names ``x`` once; a filter on
    the result would otherwise copy all of ``x`` into each of them.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.transform(F.array(x), lambda value: _nearest(value, digits))[0]


def _nearest(x: Column, digits: int) -> Column:
    scale = float(10 ** digits)
    y = x * F.lit(scale)
    spread = x * F.lit(_SPLITTER)
    high = spread - (spread - x)
    low = x - high
    err = (high * F.lit(scale) - y) + low * F.lit(scale)
    below = F.floor(y).cast("double")
    side = ((y - below) - F.lit(0.5)) + err
    even = F.when(F.pmod(below, F.lit(2.0)) == 0, below).otherwise(below + 1)
    nearest = (F.when(side > 0, below + 1)
               .when(side < 0, below)
               .otherwise(even))
    rounded = nearest / F.lit(scale) + F.lit(0.0)
    return F.when(F.abs(y) < F.lit(_INTEGRAL), rounded).otherwise(x)


def round_scaled_half_even(x: Column | str, digits: int) -> Column:
    """Round ``x * 10**digits`` to the nearest integer (halves to even) in
    double arithmetic, then divide back. This is NumPy's ``round`` rule."""
    x = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent_change(new: Column, base: Column) -> Column:
    """``(new - base) / base * 100`` in that order; null when base is 0."""
    return F.try_divide(new - base, base) * F.lit(100.0)


def shortest_label(x: Column, max_digits: int = 3) -> Column:
    """A double already rounded to ``max_digits`` decimals, written with the
    fewest decimals that give it back (at least one): 2.0, -12.5, 0.333.
    Negative zero is written as 0.0."""
    pattern = "0.0" + "#" * (max_digits - 1)
    return F.call_function("format_number", x + F.lit(0.0), F.lit(pattern))


def round_half_even_array(x, digits: int):
    """NumPy form of :func:`round_half_even` for Arrow batches inside tasks.

    Same error-free-product rule, so it agrees with Python's ``round``.
    """
    import numpy as np

    x = np.asarray(x, dtype="float64")
    scale = float(10 ** digits)
    with np.errstate(invalid="ignore", over="ignore"):
        y = x * scale
        spread = x * _SPLITTER
        high = spread - (spread - x)
        low = x - high
        err = (high * scale - y) + low * scale
        below = np.floor(y)
        side = ((y - below) - 0.5) + err
        even = np.where(np.mod(below, 2.0) == 0, below, below + 1)
        nearest = np.where(side > 0, below + 1, np.where(side < 0, below, even))
        rounded = nearest / scale + 0.0
    return np.where(np.abs(y) < _INTEGRAL, rounded, x)
