"""Display formatting for statements: HTML escaping, amounts and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML escapes applied to text placed in a statement, in application order
# (the ampersand first so later entities are not escaped again).
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def escape_html(col: Column) -> Column:
    """Escape & < > " ' ; NULL prints as empty."""
    out = F.coalesce(col.cast("string"), F.lit(""))
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def format_amount(col: Column) -> Column:
    """``1,234.50`` style: rounded half away from zero, thousands commas, two decimals."""
    return F.coalesce(F.format_number(F.round(col, 2), 2), F.lit(""))


def format_us_date(col: Column) -> Column:
    """``MM/DD/YYYY``; NULL prints as empty."""
    return F.coalesce(F.date_format(col, "MM/dd/yyyy"), F.lit(""))
