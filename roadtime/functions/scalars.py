"""Scalar column expressions.

They behave the same with ANSI mode on or off: divisions that may hit zero
use ``try_divide`` and text is read with ``try_cast`` so bad input becomes
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(number: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite; NULL or false otherwise."""
    return F.abs(_col(number)) < float("inf")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def abs_error(label: Column | str, prediction: Column | str) -> Column:
    """|label - prediction|."""
    return F.abs(_col(label) - _col(prediction))


def percent_error(label: Column | str, prediction: Column | str) -> Column:
    """100 * (label - prediction) / label: signed, positive when under-predicted,
    NULL when the label is 0."""
    lab = _col(label)
    return F.when(lab != 0, F.lit(100.0) * (lab - _col(prediction)) / lab)


def format_duration(milliseconds: Column | str) -> Column:
    """Milliseconds as clock text ``HH:MM:SS.mmm``.

    The value is rounded to whole milliseconds; hours have at least two digits
    and do not wrap at 24. NULL, NaN and negative values give NULL.
    """
    ms_in = _col(milliseconds).cast("double")
    ok = ms_in.isNotNull() & ~F.isnan(ms_in) & (ms_in >= 0) & (ms_in < F.lit(9.2e18))
    ms = F.when(ok, F.round(ms_in)).cast("long")
    hours = F.floor(ms / 3600000)
    minutes = F.floor(ms / 60000) % 60
    seconds = F.floor(ms / 1000) % 60
    millis = ms % 1000
    return F.when(ok, F.format_string("%02d:%02d:%02d.%03d", hours, minutes, seconds, millis))


def to_flag(x: Column | str) -> Column:
    """True only for values above 0; 0, negatives and NaN are false, NULL stays NULL.

    Spark orders NaN above every number, so ``NaN > 0`` alone would be true.
    """
    v = _col(x)
    return (v > 0) & ~F.isnan(v)


def to_indicator(flag: Column | str) -> Column:
    """True to 1.0, false to 0.0, NULL to NULL."""
    return _col(flag).cast("double")


_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))$"


def parse_number(text: Column | str) -> Column:
    """Text to double: surrounding white space ignored, decimal and exponent
    forms read, ``NaN`` is NaN, anything else that is not a number is NULL."""
    trimmed = F.btrim(_col(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def parse_whole_number(text: Column | str, type_name: str = "int") -> Column:
    """Text to a whole number, cut toward zero (``'7.9'`` gives 7); NULL when
    the text is not a number or does not fit."""
    return parse_number(text).try_cast(type_name)


def is_number(text: Column | str) -> Column:
    return parse_number(text).isNotNull()

