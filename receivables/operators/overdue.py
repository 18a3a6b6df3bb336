"""Overdue filters and the reports built on the overdue list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.config import Rules
from receivables.functions import as_of_lit, contains_any, midnights_between, money2

# The overdue report's columns, in order.
OVERDUE_COLUMNS = (
    "company_no", "invoice_no", "acctno", "customer_name", "currency", "document_date",
    "due_date", "invoice_total", "converted_invoice_total", "open_balance",
    "converted_open_balance", "oa", "coa", "apply_to_period", "customer_po",
)


def overdue_filter(df: DataFrame, as_of, rules: Rules) -> DataFrame:
    """Billable and overdue: converted open amount at least the threshold, due date
    strictly before the as-of date, not intercompany, company not excluded (a NULL
    company or name is dropped)."""
    t = as_of_lit(as_of)
    company = F.col("companyno")
    return df.where(
        (F.col("coa") >= F.lit(rules.min_amount))
        & (F.col("inv_due").cast("date") < t.cast("date"))
        & ~contains_any("name", rules.intercompany_patterns)
        & company.isNotNull()
        & ~company.isin(list(rules.excluded_companies))
    )


def days_overdue(report: DataFrame, as_of: str) -> DataFrame:
    """Calendar days from the due date to the as-of date, both at midnight; rows
    without a positive count are removed."""
    d = midnights_between(F.col("due_date"), as_of_lit(as_of))
    return report.withColumn("days_overdue", d.cast("int")).where(F.col("days_overdue") > 0)


def customer_summary(report: DataFrame) -> DataFrame:
    """Per customer name across companies: total converted open amount, invoice
    count and oldest due date."""
    return (
        report.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(
            money2(F.coalesce(F.sum("coa"), F.lit(0))).alias("total_overdue"),
            F.count("invoice_no").alias("invoice_count"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def overdue_customers(report: DataFrame) -> DataFrame:
    """Distinct customer names, compared exactly."""
    return report.select("customer_name").distinct()


def preview_customers(report: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` distinct names in code-point order, numbered from 1.

    A top-n report: names are de-duplicated in parallel, then Spark's
    ``TakeOrderedAndProject`` keeps ``n`` per partition before the final pick.
    """
    top = overdue_customers(report).orderBy(F.col("customer_name").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("customer_name").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_name")


def select_statements(report: DataFrame, name: str | None = None,
                      company: int | None = None) -> DataFrame:
    """Rows of one customer (exact name), optionally one company. Without a name
    every row is kept and the company is ignored."""
    if name is None:
        return report
    out = report.where(F.col("customer_name") == name)
    if company is not None:
        out = out.where(F.col("company_no") == company)
    return out


def overdue_by_currency(report: DataFrame) -> DataFrame:
    """Exposure per company and converted currency, never added across currencies."""
    return report.groupBy("company_no", "currency").agg(
        F.count("*").alias("invoice_count"),
        money2(F.coalesce(F.sum("coa"), F.lit(0))).alias("coa_total"),
        money2(F.coalesce(F.sum("oa"), F.lit(0))).alias("oa_total"),
        F.count_distinct("customer_name").alias("customers"),
    )


def overdue_days_quantiles(days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days overdue per company.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a company holding most rows costs no more memory than any other.
    """
    return days.groupBy("company_no").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("days_overdue", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("days_overdue", 0.9, accuracy).cast("int").alias("p90_days"),
    )
