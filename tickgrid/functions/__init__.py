"""Column expressions shared by the operators."""

from tickgrid.functions.timefmt import (
    bucket_start,
    day_start,
    format_moment17,
    minute_of_day,
    ms_of_day,
    parse_moment17,
    parse_yyyymmdd,
    parse_hhmm,
)
from tickgrid.functions.text import (
    format_number,
    full_match,
    strip_quotes,
    validate_float_format,
)

__all__ = [
    "bucket_start",
    "day_start",
    "format_moment17",
    "format_number",
    "full_match",
    "minute_of_day",
    "ms_of_day",
    "parse_hhmm",
    "parse_moment17",
    "parse_yyyymmdd",
    "strip_quotes",
    "validate_float_format",
]
