"""Column expressions that clean and type text values as senders typed them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value.
OUTER_WHITESPACE = " \t\n\r\f\x0b"

# A plain decimal number: optional sign, digits with an optional fraction, optional
# exponent. Text made only of these characters that Spark's (Java's) double parser
# accepts is exactly such a number; checking the characters and casting is much cheaper
# than a regular expression per value.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_CHARS = "0123456789+-.eE"
# Spellings of NaN and the infinities that are accepted (case-insensitive).
SPECIAL_FLOATS = ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim outer white space, then drop every single quote; empty text becomes NULL.

    Trimming comes first so spaces inside quotes survive: "  ' I-95 ' " gives " I-95 ".
    """
    trimmed = F.btrim(_col(c), F.lit(OUTER_WHITESPACE))
    return F.nullif(F.replace(trimmed, F.lit("'"), F.lit("")), F.lit(""))


def _decimal_chars_only(v: Column) -> Column:
    return F.btrim(v, F.lit(DECIMAL_CHARS)) == F.lit("")


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (no NaN, infinity or separators)."""
    v = _col(c)
    number = v.try_cast("double")
    return _decimal_chars_only(v) & number.isNotNull() & (F.abs(number) < F.lit(float("inf")))


def parse_double(c: str | Column) -> Column:
    """Decimal text as a double; NaN and +/-inf spellings give NaN and infinities; else NULL."""
    v = _col(c)
    special = F.lower(v).isin(list(SPECIAL_FLOATS))
    return F.when(_decimal_chars_only(v) | special, v.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero ('12.7' gives 12, '1e6' 1000000).

    Non-numbers, non-finite values and numbers outside the 32-bit range give NULL.
    """
    v = _col(c)
    return F.when(_decimal_chars_only(v), v.try_cast("double").try_cast("int"))


def parse_typed(c: str | Column, data_type: str) -> Column:
    """Parse cleaned text into 'int', 'double' or keep it as 'string'."""
    if data_type == "int":
        return parse_int(c)
    if data_type == "double":
        return parse_double(c)
    if data_type == "string":
        return _col(c)
    raise ValueError(f"unsupported type {data_type!r}")


def is_finite(c: str | Column) -> Column:
    """True for non-NULL values that are neither NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def is_missing(c: str | Column, nan: bool = True) -> Column:
    """NULL, or NaN when `nan` is set (only meaningful for floating columns)."""
    v = _col(c)
    return (v.isNull() | F.isnan(v)) if nan else v.isNull()
