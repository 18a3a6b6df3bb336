"""The AR aging report: open invoices and unapplied credits in six age buckets.

Invoice branch: payment totals -> balances rounded first -> open test -> cheque
totals -> open amounts -> buckets by posting date. Credit branch: refunds and
cheque applications -> changes -> running balance -> balance at the instant ->
negative ledger lines -> buckets. Both branches meet in ``all_open_items``; the
report then adds header, aging row, sales order, region, shipping flag and
purchase orders, and keeps material, non-intercompany, shipped items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.config import Rules
from receivables.functions import (
    as_of_lit,
    at_instants,
    contains_any,
    customer_key,
    key,
    status_label,
    trim_key,
)
from receivables.operators import aging as ag
from receivables.operators import credits as cr
from receivables.plans.overdue import open_lines
from receivables.sources import tables
from receivables.sources.ledger import Ledger

ALL_ITEM_COLUMNS = (
    "kind", "companyno", "subc", "acctno", "doc_no", "line", "user_doc", "invoice_no",
    "doc_category", "doc_status", "name", "doc_date", "inv_due", "post_gl_date", "doc_total",
    "open_balance", "parent_doccategory", "parent_doc_no", "sman1_code",
)

AGING_COLUMNS = (
    "as_of_day", "company_no", "subc", "key_cust_code", "customer_name", "sales_region",
    "acctno", "invoice_no", "status", "so_no", "salesperson", "document_date", "due_date",
    "invoice_total", "oa", *ag.BUCKETS, "apply_to_period", "is_intercom", "is_not_shipped",
    "customer_po",
)


@dataclass
class CreditHistory:
    events: DataFrame
    changes: DataFrame
    running: DataFrame
    balances: DataFrame


def credit_history(ledger: Ledger, as_of, instants: list[str] | None = None) -> CreditHistory:
    """Credit events, changes, running balances and the balance at ``as_of``.

    With ``instants`` the balances are read at each of them (column
    ``as_of``). The history itself does not depend on the instant, so it is
    built once, for credits issued by the last instant; only its rows are
    copied to the instants at or after each credit's date for the pick.
    """
    upto = max(instants) if instants is not None else as_of
    events = cr.credit_events(ledger.credits, ledger.refunds, ledger.credit_cheques, upto)
    changes = cr.credit_changes(events.drop("kind"))
    running = cr.credit_running_balance(changes)
    if instants is None:
        balances = cr.credit_balance_as_of(running, as_of)
    else:
        balances = cr.credit_balance_as_of(at_instants(running, instants, "doc_date"),
                                           F.col("as_of"), by=("as_of",))
    return CreditHistory(events, changes, running, balances)


@dataclass
class AgingInputs:
    invoice_lines: DataFrame
    invoice_aging: DataFrame
    credit_lines: DataFrame
    credit_aging: DataFrame
    by: tuple[str, ...] = ()


def aging_inputs(ledger: Ledger, as_of, rules: Rules = Rules(),
                 instants: list[str] | None = None, materialize: bool = True) -> AgingInputs:
    """Open invoice lines and open credit lines with their aging rows.

    Each line set feeds the report twice (as items and as the aging rows they
    are joined to), and the two uses prune different columns, so Spark would
    evaluate the whole balance and credit history twice. With ``materialize``
    both sets are written once to the shared folder and both uses read them.
    """
    by = () if instants is None else ("as_of",)
    t = as_of if instants is None else F.col("as_of")
    amounts = open_lines(ledger, t, rules, round_first=True, instants=instants).amounts
    credit_lines = cr.open_credits(credit_history(ledger, t, instants).balances,
                                   ledger.invoices, by)
    if materialize:
        amounts = amounts.select("raw_user_doc", "oa", *[c for c in ALL_ITEM_COLUMNS if c not in ("kind", "user_doc")], *by)
        amounts = tables.materialize(amounts, "aging_open_lines")
        credit_lines = tables.materialize(credit_lines, "aging_credit_lines")
    return AgingInputs(amounts, ag.invoice_aging_rows(amounts, t, by), credit_lines,
                       ag.credit_aging_rows(credit_lines, t, by), by)


def all_open_items(inputs: AgingInputs) -> DataFrame:
    """Open invoice lines and open credit lines in one relation (a bag)."""
    by = inputs.by
    inv = inputs.invoice_lines.select(
        F.lit("invoice").alias("kind"), "companyno", "subc", "acctno", "doc_no", "line",
        F.col("raw_user_doc").alias("user_doc"), "invoice_no", "doc_category", "doc_status",
        "name", "doc_date", "inv_due", "post_gl_date", "doc_total", "open_balance",
        "parent_doccategory", "parent_doc_no", "sman1_code", *by)
    crd = inputs.credit_lines.select(
        F.lit("credit").alias("kind"), "companyno", "subc", "acctno",
        key("doc_no").alias("doc_no"), key("line").alias("line"), "user_doc",
        trim_key("user_doc").alias("invoice_no"), "doc_category", "doc_status", "name",
        "doc_date", "inv_due", "post_gl_date", "doc_total", "open_balance",
        "parent_doccategory", "parent_doc_no", "sman1_code", *by)
    return inv.unionByName(crd)


def aging_detail(ledger: Ledger, as_of, rules: Rules = Rules(), drop_flagged: bool = True,
                 instants: list[str] | None = None) -> DataFrame:
    """The aging report rows at ``as_of`` (or at each of ``instants``, in one plan).

    With ``drop_flagged`` False the intercompany and unshipped items stay in,
    flagged, for review.
    """
    inputs = aging_inputs(ledger, as_of, rules, instants)
    by = inputs.by
    items = all_open_items(inputs)
    aging = inputs.invoice_aging.unionByName(inputs.credit_aging).select(
        F.col("invoice_no").alias("_a_no"), F.col("line").alias("_a_line"), "oa", *ag.BUCKETS,
        *[F.col(b).alias(f"_a_{b}") for b in by])
    hdr = ledger.headers.select(key("user_doc").alias("_h_user_doc"), key("doc_no").alias("_h_doc"),
                                F.col("doc_status").alias("_h_status"))
    unshipped = ag.unshipped_invoices(ledger.headers, ledger.lines,
                                      rules.unshipped_companies).select(
        F.col("invoice_no").alias("_u_no"), F.lit(True).alias("_u"))
    orders = ledger.orders.select(key("doc_no").alias("_h_doc"),
                                  trim_key("cust_po").alias("customer_po"))

    # Material items only: the aging row must exist and round to at least one unit.
    oa = F.floor(F.col("oa"))
    material = (((F.col("doc_total") > 0) & (oa >= 1)) | ((F.col("doc_total") < 0) & (oa <= -1)))
    cond = (key(items["user_doc"]) == aging["_a_no"]) & (key(items["line"]) == aging["_a_line"])
    for b in by:
        cond = cond & (items[b] == aging[f"_a_{b}"])
    j = items.join(aging, cond).where(material)
    j = j.join(hdr, key(j["user_doc"]) == hdr["_h_user_doc"], "left").where(
        (F.col("_h_status") != rules.void_status) | F.col("_h_status").isNull())
    j = j.withColumn("is_intercom", contains_any("name", rules.intercompany_patterns))
    j = j.join(unshipped, j["invoice_no"] == unshipped["_u_no"], "left").withColumn(
        "is_not_shipped", F.coalesce(F.col("_u"), F.lit(False)))
    if drop_flagged:
        j = j.where(~F.col("is_intercom") & ~F.col("is_not_shipped"))
    else:
        j = j.where(F.col("is_intercom") | F.col("is_not_shipped"))
    j = ag.attach_sales_order(j, ledger.order_documents)
    j = ag.attach_sales_region(j, ledger.customer_search)
    j = j.join(orders, "_h_doc", "left")
    return j.select(
        (F.col("as_of") if by else as_of_lit(as_of)).alias("as_of_day"),
        F.col("companyno").alias("company_no"),
        "subc",
        customer_key(F.col("subc"), F.col("acctno")).alias("key_cust_code"),
        F.col("name").alias("customer_name"),
        "sales_region", "acctno", "invoice_no",
        status_label(F.col("doc_status")).alias("status"),
        "so_no",
        F.col("sman1_code").alias("salesperson"),
        F.col("doc_date").alias("document_date"),
        F.col("inv_due").alias("due_date"),
        F.col("doc_total").alias("invoice_total"),
        "oa", *ag.BUCKETS,
        F.col("post_gl_date").alias("apply_to_period"),
        "is_intercom", "is_not_shipped", "customer_po",
    )


def aging_series(ledger: Ledger, instants: list[str], rules: Rules = Rules()) -> DataFrame:
    """The aging report at each instant, as one relation keyed by ``as_of_day``,
    computed by one plan that reads each ledger table once."""
    return aging_detail(ledger, None, rules, instants=instants)


def publish_aging(spark, report: DataFrame, history_path: str, as_of: str) -> DataFrame:
    """Writes one instant's report into the history table, whose partitions are the
    instants (``as_of_day``), and returns that instant's rows. They replace earlier
    ones once all are written; until then, and if the run fails, those stay."""
    tables.publish_partition(spark, report, history_path, "as_of_day", as_of)
    return tables.read_partitions(spark, history_path, report.schema, "as_of_day", as_of)
