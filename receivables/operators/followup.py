"""What the collections desk follows up: changes of the overdue report, customers
reminded before and what they paid then, how late accounts usually pay, and which
credit should pay which debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.functions import as_of_lit, code, midnights_between, money2, trim_key
from receivables.operators.documents import billed_documents, with_settlement
from receivables.operators.ordered import carried_forward, running_total

CUSTOMER_RUN = r"^\d{4}-\d\d-\d\d \((prod|trial) \d+\)\z"


def overdue_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Invoices that are new, cleared, reduced, increased or unchanged between two overdue reports.

    Rows are summed per company, invoice number and currency; a NULL currency is one of its own.
    """
    keys = ["company_no", "invoice_no", "currency"]
    rows = before.select(*keys, "customer_name", "coa", F.lit(False).alias("current")).unionByName(
        now.select(*keys, "customer_name", "coa", F.lit(True).alias("current")))
    current, amount, name = F.col("current"), F.coalesce("coa", F.lit(0)), F.col("customer_name")
    total = lambda rows_of: F.sum(F.when(rows_of, amount)).cast("decimal(19,2)")
    sums = rows.groupBy(*keys).agg(
        F.max("current").alias("is_now"), F.min("current").alias("only_now"),
        F.min(F.when(current, name)).alias("name_now"), F.min(F.when(~current, name)).alias("name_before"),
        total(~current).alias("coa_before"), total(current).alias("coa_now"))
    change = (F.when(F.col("only_now"), "new").when(~F.col("is_now"), "cleared")
              .when(F.col("coa_now") < F.col("coa_before"), "reduced")
              .when(F.col("coa_now") > F.col("coa_before"), "increased").otherwise("unchanged"))
    return sums.select(*keys, F.when(F.col("is_now"), F.col("name_now")).otherwise(F.col("name_before")).alias("customer_name"),
                       "coa_before", "coa_now", change.alias("change"))


def reminder_escalation(statements: DataFrame, log: DataFrame, as_of: str) -> DataFrame:
    """How often and since when each statement's customer was reminded before ``as_of``.

    Only runs that reach customers count. The log is summed per customer before it is joined.
    """
    keys = ["customer_name", "company_no"]
    past = log.where((F.col("logged_at") < as_of_lit(as_of)) & F.col("run_label").rlike(CUSTOMER_RUN))
    delivered = past.where(F.col("status") == "SUCCESS").groupBy(*keys).agg(
        F.count_distinct(F.substring("run_label", 1, 10)).alias("reminder_days"),
        F.min("logged_at").alias("first_reminded"), F.max("logged_at").alias("last_reminded"),
        F.max_by("total_amount", F.struct("logged_at", "log_id")).alias("last_total"))
    failures = past.where(F.col("status") == "FAILED").join(delivered.select(*keys, "last_reminded"), keys, "left").where(
        F.col("last_reminded").isNull() | (F.col("logged_at") > F.col("last_reminded")))
    failed = failures.groupBy(*keys).agg(F.count("*").alias("failed_since"))
    return (statements.select(*keys, F.col("total_amount").alias("total_now")).join(delivered, keys, "left").join(failed, keys, "left")
            .select(*keys, "total_now", F.coalesce("reminder_days", F.lit(0)).cast("long").alias("reminder_days"), "first_reminded",
                    "last_reminded", "last_total", F.coalesce("failed_since", F.lit(0)).cast("long").alias("failed_since")))


def payment_delay_by_account(invoices: DataFrame, payments: DataFrame, as_of: str, void_status: int = 11) -> DataFrame:
    """Documents settled up to ``as_of`` per account, and the days from their due day to settlement."""
    settled = with_settlement(billed_documents(invoices, void_status), payments, as_of, void_status).where("settled_at IS NOT NULL")
    days = midnights_between(F.col("due"), F.col("settled_at"))
    return settled.groupBy("acctno").agg(
        F.count("*").alias("settled"), F.sum("total").cast("decimal(19,4)").alias("settled_total"),
        F.count_if(days > 0).alias("late"), F.avg(days).alias("mean_days_late"))


def reminder_response(log: DataFrame, invoices: DataFrame, payments: DataFrame, void_status: int = 11, days: int = 7) -> DataFrame:
    """Per run that reached customers: its statements, how many were followed by a payment
    within ``days`` days, and the amount of these payments.

    A payment belongs to a statement if it is for a document of the same customer name and
    company that was due before the statement's time. Statements and payments meet by
    customer and calendar day, so a customer with very many payments is spread over tasks
    and no payment is compared with statements of other weeks.
    """
    customer = ["customer_name", "company_no"]
    statements = (log.where(F.col("run_label").rlike(CUSTOMER_RUN) & (F.col("status") == "SUCCESS"))
                  .groupBy("run_label", *customer).agg(F.min("logged_at").alias("sent_at")))
    # A document was due before an instant if its earliest due date was.
    documents = (invoices.where("doc_total > 0 AND inv_due IS NOT NULL")
                 .groupBy(trim_key("doc_no").alias("number"), code("doc_category").alias("category"),
                          F.col("name").alias("customer_name"), F.col("companyno").alias("company_no"))
                 .agg(F.min("inv_due").alias("due")))
    received = (payments.where((F.col("doc_status") != void_status) & (F.col("amount") > 0) & F.col("period_date").isNotNull())
                .groupBy(trim_key("pay_doc_no").alias("number"), code("pay_doc_category").alias("category"), "period_date")
                .agg(F.sum("amount").alias("amount")))
    by_customer = (received.join(documents, ["number", "category"]).withColumn("day", F.to_date("period_date"))
                   .groupBy(*customer, "day", "period_date", "due").agg(F.sum("amount").alias("amount")))
    week = F.sequence(F.to_date("sent_at"), F.date_add(F.to_date("sent_at"), days))
    end = F.col("sent_at") + F.make_dt_interval(F.lit(days))
    paid = (statements.withColumn("day", F.explode(week)).join(by_customer, [*customer, "day"])
            .where((F.col("period_date") > F.col("sent_at")) & (F.col("period_date") <= end) & (F.col("due") < F.col("sent_at")))
            .groupBy("run_label", *customer).agg(F.sum("amount").alias("amount")))
    every = statements.groupBy("run_label").agg(F.count("*").alias("statements"))
    answered = paid.groupBy("run_label").agg(F.count("*").alias("statements_paid"), F.sum("amount").alias("amount_paid"))
    return every.join(answered, "run_label", "left").select(
        "run_label", "statements", F.coalesce("statements_paid", F.lit(0)).cast("long").alias("statements_paid"),
        F.coalesce("amount_paid", F.lit(0)).cast("decimal(19,4)").alias("amount_paid"))


def credit_application_plan(balances: DataFrame, overdue: DataFrame) -> DataFrame:
    """Which unapplied credit pays which overdue invoice, the oldest credit first, to the debt due first.

    Credits and debts of an account each cover a range of its running totals. Where two
    ranges overlap, the credit pays the debt that much. Ranges are laid end to end, so
    every overlap begins where a credit or a debt does: each of these places needs only
    the credit and the debt that reach there, and the result has no more rows than both
    sides together. Rows without an account are left out.
    """
    order = ("at", "number", "line", "user_doc", "company_no")
    none = lambda kind: F.lit(None).cast(kind)
    credits = balances.where("open_balance < 0").select(
        trim_key("acctno").alias("acctno"), F.lit("credit").alias("kind"), F.col("doc_date").alias("at"), F.col("doc_no").alias("number"),
        "line", "user_doc", none("int").alias("company_no"), (-F.col("open_balance")).alias("amount"))
    debts = (overdue.where("oa > 0").groupBy(trim_key("acctno").alias("acctno"), "company_no", F.col("invoice_no").alias("number"))
             .agg(F.min("due_date").alias("at"), F.sum("oa").alias("amount"))
             .select("acctno", F.lit("debt").alias("kind"), "at", "number", none("string").alias("line"), none("string").alias("user_doc"),
                     "company_no", "amount"))
    ranges = running_total(credits.unionByName(debts).where("acctno IS NOT NULL"), ("acctno", "kind"), order, "amount", "upto")
    item = F.struct(*order, "upto")
    places = ranges.select("acctno", "kind", (F.col("upto") - F.col("amount")).alias("place"),
                           *[F.when(F.col("kind") == k, item).alias(k) for k in ("credit", "debt")])
    # Where both begin at one place, the credit's row still sees the debt that ends there.
    met = carried_forward(places, ("acctno",), ("place", "kind"), ("credit", "debt"))
    applied = F.least("credit.upto", "debt.upto") - F.col("place")
    return met.withColumn("applied", applied).where("credit IS NOT NULL AND debt IS NOT NULL AND applied > 0").select(
        "acctno", F.col("credit.number").alias("doc_no"), "credit.line", "credit.user_doc", F.col("credit.at").alias("doc_date"),
        "debt.company_no", F.col("debt.number").alias("invoice_no"), F.col("debt.at").alias("due_date"), money2(F.col("applied")).alias("applied"))
