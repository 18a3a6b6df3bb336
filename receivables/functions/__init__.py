"""Column expressions shared by the operators; each is a Spark built-in composition."""

from receivables.functions.text import (
    code,
    contains_any,
    key,
    strip_ws,
    trim_key,
)
from receivables.functions.money import money, money2, round2
from receivables.functions.dates import as_of_lit, at_first_instant, at_instants, midnights_between, month_end_instants
from receivables.functions.html import escape_html, format_amount, format_us_date

__all__ = [
    "as_of_lit",
    "at_first_instant",
    "at_instants",
    "code",
    "contains_any",
    "escape_html",
    "format_amount",
    "format_us_date",
    "key",
    "midnights_between",
    "money",
    "money2",
    "month_end_instants",
    "round2",
    "strip_ws",
    "trim_key",
]
