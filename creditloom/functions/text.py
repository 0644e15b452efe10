"""Parse and validate user-entered numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_NUMBER_PATTERN = rf"\A[+-]?(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?\z"
_MISSING_NUMBER_PATTERN = r"\A(?:[+-]?[nN][aA][nN])?\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only strips spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_number(text: Column) -> Column:
    """Parse a string as a double: null if missing (null, blank or 'nan'), NaN if invalid.

    Accepts decimal numbers with optional surrounding whitespace, an exponent, and single
    underscores between digits. Anything else is invalid, including values that a cast would
    accept: '1d', '0x1p3', 'inf', '1e999'.
    """
    trimmed = trim_whitespace(text)
    number = F.replace(trimmed, F.lit("_")).try_cast("double")
    # Zero times infinity is NaN, so the sum maps overflow to NaN and leaves other values unchanged.
    return F.when(trimmed.rlike(_NUMBER_PATTERN), number + number * 0.0).when(
        ~trimmed.rlike(_MISSING_NUMBER_PATTERN), math.nan
    )


def is_invalid_number(parsed: Column) -> Column:
    """Return whether `parse_number` flagged the value as invalid. Never returns null."""
    return F.isnan(parsed)


def null_if_invalid(parsed: Column) -> Column:
    """Replace invalid (NaN) results of `parse_number` with null."""
    return F.nanvl(parsed, F.lit(None))
