"""Exported report files: the overdue report with display labels, and reading such
files back with their labels and known aliases mapped to the standard names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.operators.overdue import OVERDUE_COLUMNS

# Display labels of the exported overdue report, one per standard column, in order.
OVERDUE_LABELS = (
    "Company No.", "Invoice No.", "ACCTNO", "Customer Name", "Converted Currency",
    "Document Date", "Due Date", "Invoice Total", "Converted Invoice Total", "Open Balance",
    "Converted Open Balance", "OA", "C_OA", "Apply to Period", "Customer PO",
)

# Known aliases per standard name, in priority order (the first present wins).
OVERDUE_ALIASES: dict[str, tuple[str, ...]] = {
    "line_no": ("Line No.",),
    **{c: (label,) for c, label in zip(OVERDUE_COLUMNS, OVERDUE_LABELS)},
    "acctno": ("ACCTNO", "AcctNo"),
}

# Known spellings of the open-items columns in files from other tools, per
# standard name, in priority order.
OPEN_ITEM_ALIASES: dict[str, tuple[str, ...]] = {
    "customer_name": ("CustomerName", "Customer Name", "cust_name"),
    "invoice_no": ("InvoiceNo", "Invoice #", "InvoiceNo.", "inv_no"),
    "balance": ("Balance", "BalanceAmount", "Outstanding"),
    "due_date": ("DueDate", "Due Date"),
    "document_date": ("DocumentDate", "InvoiceDate", "Invoice Date"),
    "po_number": ("PO_Number", "PO#", "PO No"),
}

OVERDUE_TYPES = {
    "line_no": "int", "company_no": "int",
    "document_date": "timestamp_ntz", "due_date": "timestamp_ntz", "apply_to_period": "timestamp_ntz",
    **{c: "decimal(19,2)" for c in ("invoice_total", "converted_invoice_total", "open_balance",
                                    "converted_open_balance", "oa", "coa")},
}

NULL_TEXT = "\\N"
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "nullValue": NULL_TEXT, "emptyValue": '""', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def standardize_columns(df: DataFrame, aliases: dict[str, tuple[str, ...]]) -> DataFrame:
    """Renames known aliases to standard names, only where the standard name is
    absent; among several aliases of one name the first present wins. Other
    columns are kept unchanged."""
    present = set(df.columns)
    renames: dict[str, str] = {}
    for target, names in aliases.items():
        if target in present or target in renames.values():
            continue
        for a in names:
            if a in present and a not in renames:
                renames[a] = target
                break
    # Positional and exact: Spark's name resolution ignores case, so renaming by
    # name could also catch an alias that differs only in case.
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def export_overdue_report(report: DataFrame, path: str, labels: dict[str, str] | None = None) -> None:
    """Writes the report as CSV with display labels and a leading line number.

    Lines are numbered in report order (customer name, due date, invoice
    number, then the other columns) without a single-task sort, and written
    in that order.
    """
    from receivables.operators.statements import number_within_groups

    names = dict(zip(OVERDUE_COLUMNS, OVERDUE_LABELS))
    names.update(labels or {})
    order = ("customer_name", "due_date", "invoice_no",
             *[c for c in OVERDUE_COLUMNS if c not in ("customer_name", "due_date", "invoice_no")])
    numbered = number_within_groups(report, (), order, name="line_no")
    out = numbered.orderBy("line_no").select(
        F.col("line_no").alias("Line No."), *[F.col(c).alias(names[c]) for c in OVERDUE_COLUMNS])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_overdue_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported overdue report: header names standardized, declared types applied."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    std = standardize_columns(raw, OVERDUE_ALIASES)
    return std.withColumns({c: F.col(c).cast(t) for c, t in OVERDUE_TYPES.items()
                            if c in std.columns})
