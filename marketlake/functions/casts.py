"""Lenient text-to-number casts used when cleaning raw exports.

Raw numbers arrive as text with local decimal commas, currency prefixes and
words mixed in. Only plain decimal numbers convert; everything else becomes
NULL instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.common import as_col

# A decimal number: optional sign, digits with an optional point, optional
# exponent, with surrounding white space allowed.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def lenient_double(c: Column | str) -> Column:
    """Text to double when it is a decimal number, else NULL. The cast itself
    ignores the surrounding white space the pattern allows."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text to int: the decimal number truncated toward zero, else NULL."""
    return lenient_double(c).try_cast("int")


def lenient_cast(c: Column | str, type_name: str) -> Column:
    if type_name == "double":
        return lenient_double(c)
    if type_name == "int":
        return lenient_int(c)
    raise ValueError(f"no lenient cast to {type_name}")
