"""Billed documents and when their payments settled them.

A document is what an account owes under one number, category and status, whatever
number of ledger lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.functions import as_of_lit, code, trim_key

PAID_BY = ["number", "category", "doc_status"]  # what a payment names of its document
SETTLED_BELOW = 1  # a document with less than this left to pay counts as settled


def billed_documents(invoices: DataFrame, void_status: int = 11) -> DataFrame:
    """Invoices and debit memos with a total above 0 and a due date; repeated lines count once."""
    return (invoices.where((F.col("doc_status") != void_status) & code("doc_category").isin("IV", "DM")).dropDuplicates(["doc_no", "line"])
            .groupBy(trim_key("acctno").alias("acctno"), trim_key("doc_no").alias("number"), code("doc_category").alias("category"), "doc_status")
            .agg(F.sum("doc_total").alias("total"), F.max("inv_due").alias("due"), F.min("doc_date").alias("issued"),
                 F.min("post_gl_date").alias("posted"), F.min("companyno").alias("company_no"), F.count("*").alias("lines"))
            .where("due IS NOT NULL AND total > 0"))


def received(payments: DataFrame, as_of: str, void_status: int = 11) -> DataFrame:
    """Payments dated up to ``as_of``, summed per document and date."""
    return (payments.where((F.col("doc_status") != void_status) & (F.col("period_date") <= as_of_lit(as_of)))
            .groupBy(trim_key("pay_doc_no").alias("number"), code("pay_doc_category").alias("category"), "doc_status", "period_date")
            .agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount")))


def with_settlement(documents: DataFrame, payments: DataFrame, as_of: str, void_status: int = 11) -> DataFrame:
    """Adds ``settled_at``: the first payment date up to ``as_of`` that leaves less than
    SETTLED_BELOW of the total, or null."""
    so_far = Window.partitionBy(*PAID_BY).orderBy("period_date")
    paid = received(payments, as_of, void_status).withColumn("paid", F.sum("amount").over(so_far))
    settled = (documents.select("acctno", *PAID_BY, "total").join(paid, PAID_BY).where(F.col("total") - F.col("paid") < SETTLED_BELOW)
               .groupBy("acctno", *PAID_BY).agg(F.min("period_date").alias("settled_at")))
    return documents.join(settled, ["acctno", *PAID_BY], "left")
