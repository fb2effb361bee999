"""Number formatting and reason-string column functions, all evaluated in the JVM.

Spark's ``format_number`` and ``bround`` round the shortest decimal spelling of a
double, not its exact binary value: 25.05 is stored as 25.0500000000000007..., so the
correctly rounded one-decimal text is ``25.1``, while rounding the spelling "25.05"
half-to-even gives ``25.0``. Amounts summed from two-decimal prices hit such spelled
ties often. ``round_exact`` and ``format_fixed`` detect a spelled tie and settle it by
the sign of the exact difference between the double and the tie, found with an
error-free product (Dekker's two-product), so results equal correctly rounded
conversion of the binary value with exact ties to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two_product_error(a: Column, b: float) -> tuple[Column, Column]:
    """(fl(a*b), exact(a*b) - fl(a*b)) with plain double arithmetic."""
    p = a * F.lit(b)
    ca = F.lit(_SPLITTER) * a
    a_hi = ca - (ca - a)
    a_lo = a - a_hi
    cb = _SPLITTER * b
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    err = ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    return p, err


def _abs_rounded_decimal(c: Column, digits: int) -> Column:
    """|c| correctly rounded to ``digits`` decimals, exact ties to even, as a decimal."""
    a = F.abs(c)
    spelled = a.cast("decimal(38,18)")
    scale = 10 ** (digits + 1)
    scaled = spelled * F.lit(scale).cast("decimal(38,0)")
    tie = (scaled == F.floor(scaled)) & (F.pmod(F.floor(scaled), F.lit(10)) == 5)
    p, err = _two_product_error(a, float(scale))
    target = scaled.cast("double")
    direction = F.when(p != target, F.signum(p - target)).otherwise(F.signum(err))
    unit = F.lit(10 ** digits).cast("decimal(38,0)")
    rounded = (
        F.when(~tie, F.bround(spelled, digits))
        .when(direction > 0, F.round(spelled, digits))
        .when(direction < 0, F.floor(spelled * unit) / unit)
        .otherwise(F.bround(spelled, digits))
    )
    return rounded.cast(f"decimal(38,{digits})")


def _is_negative(c: Column) -> Column:
    return (c < 0) | (c.cast("string") == "-0.0")


def round_exact(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, correctly from its binary value, ties to even."""
    c = _col(col)
    r = _abs_rounded_decimal(c, digits).cast("double")
    return F.when(c.isNull(), F.lit(None).cast("double")).when(_is_negative(c), -r).otherwise(r)


def format_fixed(col: Column | str, digits: int, null_text: str | None = None) -> Column:
    """Fixed-point text with exactly ``digits`` decimals and no thousands separator.

    Matches Python's ``f"{x:.{digits}f}"``: correctly rounded, ties to even, and a
    minus sign kept on values that round to zero (``-0.000``). Null gives
    ``null_text`` (null by default).
    """
    c = _col(col)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    body = F.call_function("format_number", _abs_rounded_decimal(c, digits), F.lit(pattern))
    text = F.concat(F.when(_is_negative(c), F.lit("-")).otherwise(F.lit("")), body)
    out = F.when(c.isNotNull(), text)
    if null_text is not None:
        out = out.otherwise(F.lit(null_text))
    return out


def signed_fixed(col: Column | str, digits: int) -> Column:
    """Fixed-point text with a ``+`` only when the unrounded value is above 0."""
    c = _col(col)
    return F.concat(F.when(c > 0, F.lit("+")).otherwise(F.lit("")), format_fixed(c, digits))


def first_clause(col: Column | str, sep: str = ";") -> Column:
    """Text before the first ``sep`` (the whole text when absent), trimmed of spaces."""
    return F.trim(F.substring_index(_col(col), sep, 1))
