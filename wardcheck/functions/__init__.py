"""Column expressions shared by the operators."""

from wardcheck.functions.expressions import (
    WHITESPACE_CLASS,
    as_date,
    count_where,
    csv_field,
    day_after,
    decimal_text,
    full_name_clean,
    full_name_concat,
    html_unescape,
    int_div,
    is_missing,
    mean_half_even,
    mean_half_up,
    month_key,
    ntz,
    status,
    strip_ws,
    to_day,
    underscore_key,
)

__all__ = [
    "WHITESPACE_CLASS", "as_date", "count_where", "csv_field", "day_after", "decimal_text",
    "full_name_clean", "full_name_concat", "html_unescape", "int_div", "is_missing",
    "mean_half_even", "mean_half_up", "month_key", "ntz", "status", "strip_ws", "to_day",
    "underscore_key",
]
