"""Statement display: invoice rows, HTML bodies and archive file names.

Everything is a column expression over the statements frame: values are
formatted and HTML-escaped with built-ins, and a template is filled by
concatenating its literal pieces with the statement's columns, once.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import escape_html, format_amount, format_us_date

TEMPLATES = Path(__file__).resolve().parent.parent / "templates"
PLACEHOLDER = re.compile(r"\{\{(\w+)(?::[^}]*)?\}\}")


def load_template(name: str = "statement.html") -> str:
    return (TEMPLATES / name).read_text(encoding="utf-8")


def invoice_display(item) -> dict:
    """Display values of one invoice element (a struct column)."""
    return {
        "po": escape_html(item["customer_po"]),
        "invoice_no": escape_html(item["invoice_no"]),
        "invoice_date": format_us_date(item["document_date"]),
        "invoice_amount": format_amount(item["converted_invoice_total"]),
        "open_balance": format_amount(item["coa"]),
        "currency": escape_html(item["currency"]),
        "due_date": format_us_date(item["due_date"]),
        "days_overdue": item["days_overdue"].cast("int"),
    }


def _row(cells: dict[str, F.Column]) -> F.Column:
    """A table row whose cells carry their column's name as class, for the template's styles."""
    parts = [F.concat(F.lit(f"<td class='{name}'>"), F.coalesce(v.cast("string"), F.lit("")), F.lit("</td>"))
             for name, v in cells.items()]
    return F.concat(F.lit("<tr>"), *parts, F.lit("</tr>"))


def row_html(item) -> F.Column:
    """The ``<tr>`` of one invoice element."""
    d = invoice_display(item)
    return _row({c: d[c] for c in ("po", "invoice_no", "invoice_date", "invoice_amount", "open_balance",
                                   "currency", "due_date", "days_overdue")})


def compact_row_html(item) -> F.Column:
    """The older six-column ``<tr>``: date, PO, number, amount, balance, due date."""
    return _row({
        "invoice_date": format_us_date(item["document_date"]), "po": escape_html(item["customer_po"]),
        "invoice_no": escape_html(item["invoice_no"]),
        "invoice_amount": F.coalesce(format_amount(item["converted_invoice_total"]), F.lit("0.00")),
        "open_balance": F.coalesce(format_amount(item["coa"]), F.lit("0.00")), "due_date": format_us_date(item["due_date"])})


def page_html() -> F.Column:
    """The body of one page of a statement; the first page also shows the statement's totals."""
    summary = F.when(F.col("page") == 1, F.concat(
        F.lit("<p>"), F.col("statement_count").cast("string"), F.lit(" overdue invoices, in total "),
        format_amount(F.col("total_amount")), F.lit("</p>"))).otherwise("")
    return F.concat(F.lit("<h1>Statement of "), F.coalesce(escape_html(F.col("customer_name")), F.lit("")), F.lit("</h1>"), summary,
                    F.lit("<table>"), F.array_join(F.transform("items", row_html), ""),
                    F.lit("</table><p>Questions: "), escape_html(F.col("contact_email")), F.lit("</p>"))


def fill_template(template: str, values: dict[str, F.Column]) -> F.Column:
    """Concatenates the template's literal pieces with the named columns.

    Each ``{{name}}`` (with an optional ``:format`` suffix) is replaced once;
    substituted text is not searched again. Unknown names stay as written.
    """
    parts: list[F.Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(template):
        parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        parts.append(F.coalesce(values[name], F.lit("")) if name in values else F.lit(m.group(0)))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def render_statements(statements: DataFrame, year: int, template: str | None = None,
                      logo_url: str = "") -> DataFrame:
    """Adds ``html``, the statement body, to each statement row.

    Needs ``customer_name``, ``invoice_rows`` (see
    ``statements.statement_rows_html``), ``invoice_count``, ``total_amount``
    and ``contact_email``.
    """
    html = fill_template(template or load_template(), {
        "customer_name": escape_html(F.col("customer_name")),
        "invoice_rows": F.col("invoice_rows"),
        "invoice_count": F.col("invoice_count").cast("string"),
        "total_overdue": format_amount(F.col("total_amount")),
        "contact_email": escape_html(F.col("contact_email")),
        "year": F.lit(str(year)),
        "logo_url": F.lit(logo_url),
    })
    return statements.withColumn("html", html)


def render_compact(groups: DataFrame, year: int, template: str | None = None) -> DataFrame:
    """The older six-column layout with its own subject and balance total."""
    total = F.aggregate("invoices", F.lit(0).cast("decimal(38,2)"),
                        lambda acc, x: acc + F.coalesce(x["coa"], F.lit(0)))
    html = fill_template(template or load_template("compact_statement.html"), {
        "customer_name": escape_html(F.col("customer_name")),
        "invoice_rows": F.array_join(F.transform("invoices", compact_row_html), ""),
        "total_overdue": format_amount(total),
        "year": F.lit(str(year)),
    })
    return groups.select(
        "customer_name", "company_no",
        F.concat(F.lit("Overdue balance of "),
                 F.coalesce(F.col("customer_name"), F.lit("None"))).alias("subject"),
        total.cast("decimal(19,2)").alias("total_balance"),
        F.size("invoices").cast("long").alias("invoice_count"),
        html.alias("html"))


def statement_file_name(groups: DataFrame, run_time: str) -> DataFrame:
    """Adds ``file_name``: name and company, unsafe characters as '_', 80 characters,
    then ``_HHMMSS.html``."""
    hhmmss = run_time.replace(":", "")
    name = F.coalesce(F.col("customer_name"), F.lit("None"))
    base = F.when(F.col("company_no").isNull(), name).otherwise(
        F.concat(name, F.lit("_Com"), F.col("company_no").cast("string")))
    safe = F.regexp_replace(base, r"[^\p{L}\p{N} _-]", "_")
    safe = F.replace(F.trim(safe), F.lit(" "), F.lit("_"))
    return groups.withColumn("file_name", F.concat(F.substring(safe, 1, 80),
                                                   F.lit(f"_{hhmmss}.html")))
