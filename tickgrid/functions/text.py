"""Text expressions: full regex matches and printf-style number formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLAGS = r"[-#+ 0,(]*"
_WIDTH = r"[0-9]{0,6}(\.[0-9]{1,6})?"
# Text with one printf conversion of a floating-point value, as java.util.Formatter
# accepts it. No flag comes twice, "-" and "0" need a width and exclude one another,
# as do "+" and the blank, and some conversions take fewer flags.
FLOAT_FORMAT = (
    r"^([^%]|%%)*%"
    rf"(?!{_FLAGS}([-#+ 0,(]){_FLAGS}\2)(?!{_FLAGS}[-0]{_FLAGS}[.a-zA-Z])(?!{_FLAGS}(-{_FLAGS}0|0{_FLAGS}-))"
    rf"(?!{_FLAGS}(\+{_FLAGS} | {_FLAGS}\+))"
    rf"({_FLAGS}{_WIDTH}f|[-#+ 0(]*{_WIDTH}[eE]|[-+ 0,(]*{_WIDTH}[gG]|[-#+ 0]*{_WIDTH}[aA])([^%]|%%)*$"
)


def strip_quotes(pattern: str) -> str:
    """Remove one leading and one trailing double quote, as configs write them."""
    p = pattern
    if p.startswith('"'):
        p = p[1:]
    if p.endswith('"'):
        p = p[:-1]
    return p


def full_match(col: Column, pattern: str) -> Column:
    """True when the Java regex matches the whole string (not a substring)."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


def validate_float_format(fmt: str) -> bool:
    """True when ``fmt`` holds exactly one floating-point conversion."""
    return bool(re.match(FLOAT_FORMAT, fmt or ""))


def format_number(col: Column, fmt: str) -> Column:
    """Format a double with a printf pattern in the English locale.

    Spark's ``format_string`` uses ``java.util.Formatter``, which rounds the
    shortest decimal form half away from zero and always writes a ``.``.
    """
    return F.format_string(fmt, col)
