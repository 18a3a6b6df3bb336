"""Reconciliation and data-quality checks over the ledger and its balances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import code, round2, trim_key

# Text keys that the reports trim before matching, by table.
PADDED_KEYS = (
    ("ar_invoices", ("acctno", "subc", "user_doc", "name")),
    ("ar_payments", ("pay_doc_no",)),
    ("invoice_headers", ("user_doc",)),
    ("invoice_orders", ("cust_po",)),
    ("credit_docs", ("acctno",)),
    ("ar_ap_entries", ("doc_no", "line")),
    ("cheque_headers", ("acctno",)),
    ("customer_search", ("acctno",)),
    ("contacts", ("acctno",)),
)


def shared_invoice_numbers(open_rows: DataFrame) -> DataFrame:
    """Invoice numbers carried by several open lines (their cheques count repeatedly)."""
    return (open_rows.groupBy(trim_key("user_doc").alias("invoice_no"))
            .agg(F.count("*").alias("open_rows"),
                 F.count_distinct("doc_no").alias("documents"),
                 F.count_distinct("companyno").alias("companies"))
            .where(F.col("open_rows") > 1))


def payment_status_mismatch(totals: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payment groups that reach a document (number and category) but no line of it
    with the same status, so no balance takes them into account."""
    inv = invoices.select(trim_key("doc_no").alias("_d"), code("doc_category").alias("_c"),
                          F.col("doc_status").alias("_s"))
    reach = totals.withColumn("_p", trim_key("pay_doc_no"))
    docs = inv.select(F.col("_d").alias("_d1"), F.col("_c").alias("_c1")).distinct()
    doc = reach.join(docs, (reach["_p"] == docs["_d1"])
                     & (reach["pay_doc_category"] == docs["_c1"]), "left_semi")
    matched = inv.where(F.col("_s").isNotNull()).select(
        F.col("_d").alias("_d2"), F.col("_c").alias("_c2"), F.col("_s").alias("_s2")).distinct()
    return doc.join(matched, (doc["_p"] == matched["_d2"])
                    & (doc["pay_doc_category"] == matched["_c2"])
                    & (doc["doc_status"] == matched["_s2"]), "left_anti").drop("_p")


def balance_oa_disagreement(amounts: DataFrame) -> DataFrame:
    """Open lines whose payment-based balance and cheque-based open amount differ."""
    ob = round2(F.col("open_balance"))
    return amounts.where(~ob.eqNullSafe(F.col("oa"))).select(
        "doc_no", "line", "invoice_no", ob.alias("open_balance"), "oa",
        round2(ob - F.col("oa")).alias("difference"))


def key_padding_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL, leading-blank and trailing-blank counts of the trimmed text keys.

    One aggregate per table (all its listed columns at once); only U+0020
    counts as a blank.
    """
    parts = []
    for table, cols in PADDED_KEYS:
        df = tables[table]
        aggs = [F.count("*").alias("_rows")]
        for c in cols:
            v = F.col(c)
            lead, trail = v.startswith(" "), v.endswith(" ")
            aggs += [F.count_if(v.isNull()).alias(f"{c}__nulls"),
                     F.count_if(lead).alias(f"{c}__leading"),
                     F.count_if(trail).alias(f"{c}__trailing"),
                     F.count_if(lead & trail).alias(f"{c}__both"),
                     F.count_distinct(F.trim(v)).alias(f"{c}__distinct")]
        counts = ("nulls", "leading", "trailing", "both")
        columns = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                            *[F.col(f"{c}__{k}").alias(k) for k in counts], F.col(f"{c}__distinct").alias("distinct_trimmed"))
                   for c in cols]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)
