"""Column expressions: tumbling windows, text parsing, clock text, flags, errors."""

from roadtime.functions.scalars import (
    abs_error,
    format_duration,
    is_finite,
    is_number,
    parse_number,
    parse_whole_number,
    percent_error,
    safe_ratio,
    to_flag,
    to_indicator,
)
from roadtime.functions.windows import duration_seconds, window_index, window_start_end

__all__ = [
    "abs_error",
    "duration_seconds",
    "format_duration",
    "is_finite",
    "is_number",
    "parse_number",
    "parse_whole_number",
    "percent_error",
    "safe_ratio",
    "to_flag",
    "to_indicator",
    "window_index",
    "window_start_end",
]
