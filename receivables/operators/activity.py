"""The statement of account: what an account was billed, paid and credited, with its balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivables.functions import as_of_lit, code, money, trim_key
from receivables.operators.ordered import running_total


def account_activity(invoices: DataFrame, payments: DataFrame, credit_events: DataFrame, since: str, as_of: str, void_status: int = 11) -> DataFrame:
    """Movements of every account from the day ``since`` up to ``as_of``, summed per day, kind and
    document, with the running balance; an opening row carries all earlier ones.

    Payments and uses of credits count for documents that the ledger holds and that are not
    void. Movements without a date or an amount are left out.
    """
    def dated(rows: DataFrame, at: str, amount: Column) -> DataFrame:
        return rows.withColumns({"day": F.to_date(at), "amount": amount}).where((F.col(at) <= as_of_lit(as_of)) & (F.col("amount") != 0))

    document = ["number", "category", "doc_status"]
    lines = invoices.where(F.col("doc_status") != void_status).dropDuplicates(["doc_no", "line"]).select(
        trim_key("acctno").alias("acctno"), trim_key("doc_no").alias("number"), code("doc_category").alias("category"), "doc_status", "doc_date", "doc_total")
    held = lines.select("acctno", *document).distinct()
    paid = (dated(payments, "period_date", -F.col("amount"))
            .groupBy(trim_key("pay_doc_no").alias("number"), code("pay_doc_category").alias("category"), "doc_status", "day")
            .agg(F.sum("amount").alias("amount")).join(held, document))
    used = (dated(credit_events.withColumnRenamed("doc_no", "number"), "change_date", F.col("change_amount"))
            .join(held.select("acctno", "number").distinct(), ["acctno", "number"], "left_semi"))
    of_kind = lambda rows, kind: rows.select("acctno", "day", F.lit(kind).alias("kind"), F.col("number").alias("doc_no"), money(F.col("amount")).alias("amount"))
    moves = (of_kind(dated(lines, "doc_date", F.col("doc_total")), "document")
             .unionByName(of_kind(paid, "payment")).unionByName(of_kind(used, "credit use")))

    # Every movement also goes to its account's opening row, with 0 if it is not an earlier one.
    start = F.lit(since).cast("date")
    earlier = F.col("day") < start
    opening = F.struct(start.alias("day"), F.lit("opening").alias("kind"), F.lit("").alias("doc_no"),
                       money(F.when(earlier, F.col("amount")).otherwise(0)).alias("amount"))
    entries = moves.select("acctno", F.inline(F.when(earlier, F.array(opening)).otherwise(F.array(opening, F.struct("day", "kind", "doc_no", "amount")))))
    rows = (entries.groupBy("acctno", "day", "kind", "doc_no").agg(money(F.sum("amount")).alias("amount"))
            .withColumn("moved", F.col("kind") != "opening"))
    return running_total(rows, ("acctno",), ("moved", "day", "kind", "doc_no"), "amount", "balance").select(
        "acctno", "day", "kind", "doc_no", "amount", money(F.col("balance")).alias("balance"))
