"""The overdue report: every open, overdue, billable ledger line at an instant.

payment totals -> invoice balances -> open test -> cheque totals -> open amounts
-> overdue, intercompany, company and any-void filters -> header and PO lookups.
One lazy DataFrame plan; Catalyst pushes the date cut-offs into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.config import Rules
from receivables.functions import at_first_instant, key, round2, trim_key
from receivables.operators.balances import (
    balances_at_instants,
    cheque_totals,
    customer_po,
    exclude_voided,
    invoice_balances,
    open_amounts,
    open_amounts_at_instants,
    open_invoices,
    payment_totals,
    with_cheques,
)
from receivables.operators.overdue import OVERDUE_COLUMNS, overdue_filter
from receivables.sources import tables
from receivables.sources.ledger import Ledger

# What the overdue report needs of an open line.
REPORTED = ("doc_no", "user_doc", "companyno", "acctno", "name", "curency_conv", "doc_date", "inv_due", "post_gl_date",
            "doc_total", "c_doc_total", "open_balance", "c_open_balance")


@dataclass
class OpenLines:
    """The intermediate relations of one instant, shared by several reports."""

    totals: DataFrame
    balances: DataFrame
    open_rows: DataFrame
    cheques: DataFrame
    amounts: DataFrame


def open_lines(ledger: Ledger, as_of, rules: Rules = Rules(), round_first: bool = False,
               invoices: DataFrame | None = None,
               instants: list[str] | None = None, materialize: bool = False) -> OpenLines:
    """Balances, open lines, cheque totals and open amounts at ``as_of``.

    ``round_first`` applies the aging report's open test on cent-rounded
    balances. ``invoices`` replaces the ledger lines (for example pre-filtered).
    With ``instants`` every relation is evaluated at each of them in one plan:
    payments and cheque lines are summed once, at the first instant that sees them,
    and each instant adds up the sums until then. Open lines, their cheques and
    amounts have the instant (column ``as_of``) as one more key. A line gets its number's
    cheque totals before it is repeated for the instants, so no copy is shuffled for them.

    The open lines feed both the cheque totals and the amounts. With
    ``materialize`` they are written once to the shared folder, with the columns of the
    overdue report, and read back, so the balances (a shuffle of every ledger line) run
    once. With ``instants`` they are not written: the cheque totals need few columns,
    and the copies are many.
    """
    inv = ledger.invoices if invoices is None else invoices
    pay, chq, by = ledger.payments, ledger.cheque_lines, ()
    if instants is not None:
        as_of, by = F.col("as_of"), ("as_of",)
        pay = at_first_instant(pay, instants, "period_date")
        chq = at_first_instant(chq, instants, "pay_apply")
    totals = payment_totals(pay, as_of, rules.void_status, by)
    if by:
        balances = balances_at_instants(inv, totals, instants, round_first)
        rows = open_invoices(balances, as_of, rules)
        cheques = cheque_totals(rows, ledger.headers, chq, as_of, instants)
        lines = balances_at_instants(with_cheques(inv, cheques), totals, instants, round_first)
        return OpenLines(totals, balances, rows, cheques, open_amounts_at_instants(open_invoices(lines, as_of, rules)))
    balances = invoice_balances(inv, totals, round_first)
    rows = open_invoices(balances, as_of, rules)
    if materialize:
        rows = tables.materialize(rows.select(*REPORTED), "open_lines")
    cheques = cheque_totals(rows, ledger.headers, chq, as_of)
    return OpenLines(totals, balances, rows, cheques, open_amounts(rows, cheques))


def attach_customer_po(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Each line's headers (matched on its number, each match repeating the line)
    and the one purchase order shown per header document.

    Open amounts leave the lines together by ``invoice_no``, the number without blanks. Headers
    are joined on it too, so that no line moves for them. Of these, a range keeps those whose
    number is the line's with its leading blanks: a second equal key would move the lines."""
    hdr = ledger.headers.select(key("user_doc").alias("_h_user_doc"), key("doc_no").alias("_h_doc"))
    po = customer_po(ledger.orders).select(F.col("doc_no").alias("_h_doc"), "cust_po")
    number = df["invoice_no"] if "invoice_no" in df.columns else trim_key(df["user_doc"])
    same = hdr["_h_user_doc"].between(df["user_doc"], df["user_doc"])
    return (df.join(hdr, (number == trim_key(hdr["_h_user_doc"])) & same, "left")
            .join(po, "_h_doc", "left"))


def report_columns(df: DataFrame, with_acctno: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = {
        "company_no": F.col("companyno"),
        "invoice_no": F.col("invoice_no"),
        "acctno": F.rtrim("acctno"),
        "customer_name": F.col("name"),
        "currency": F.col("curency_conv"),
        "document_date": F.col("doc_date"),
        "due_date": F.col("inv_due"),
        "invoice_total": round2(F.col("doc_total")),
        "converted_invoice_total": round2(F.col("c_doc_total")),
        "open_balance": round2(F.col("open_balance")),
        "converted_open_balance": round2(F.col("c_open_balance")),
        "oa": F.col("oa"),
        "coa": F.col("coa"),
        "apply_to_period": F.col("post_gl_date"),
        "customer_po": F.col("cust_po"),
    }
    return df.select(*keep, *[cols[c].alias(c) for c in OVERDUE_COLUMNS
                              if with_acctno or c != "acctno"])


def overdue_invoices(ledger: Ledger, as_of: str, rules: Rules = Rules()) -> DataFrame:
    """The overdue report at ``as_of`` (15 columns, no order)."""
    lines = open_lines(ledger, as_of, rules, materialize=True)
    billable = overdue_filter(lines.amounts, as_of, rules)
    billable = exclude_voided(billable, ledger.invoices, rules.void_status, lines.open_rows)
    return report_columns(attach_customer_po(billable, ledger))


def invoice_lookup(ledger: Ledger, as_of: str, numbers: tuple[str, ...],
                   rules: Rules = Rules()) -> DataFrame:
    """Balances and open amounts of the named invoice numbers.

    Excluded (and NULL) companies leave before balances and cheque sums are
    built; no overdue, intercompany or void filter applies. A number that is
    not open gives no row.
    """
    company = F.col("companyno")
    inv = ledger.invoices.where(company.isNotNull()
                                & ~company.isin(list(rules.excluded_companies)))
    lines = open_lines(ledger, as_of, rules, invoices=inv)
    picked = lines.amounts.where(F.col("invoice_no").isin(list(numbers)))
    return report_columns(attach_customer_po(picked, ledger), with_acctno=False)


def open_items(ledger: Ledger, as_of: str, rules: Rules = Rules()) -> DataFrame:
    """Open lines with a positive balance in the six-column open-items shape."""
    rows = open_lines(ledger, as_of, rules).open_rows.where(round2(F.col("open_balance")) > 0)
    return attach_customer_po(rows, ledger).select(
        F.col("name").alias("customer_name"),
        F.trim("user_doc").alias("invoice_no"),
        round2(F.col("open_balance")).alias("balance"),
        F.col("inv_due").alias("due_date"),
        F.col("doc_date").alias("document_date"),
        F.col("cust_po").alias("po_number"),
    )


def overdue_series(ledger: Ledger, instants: list[str], rules: Rules = Rules()) -> DataFrame:
    """The overdue report at each instant (column ``as_of``), each with its own
    cut-offs for payments, cheques, voids and due dates.

    One plan for all instants, which reads and aggregates each source row once.
    """
    t = F.col("as_of")
    amounts = open_lines(ledger, t, rules, instants=instants).amounts
    billable = exclude_voided(overdue_filter(amounts, t, rules), ledger.invoices, rules.void_status)
    return report_columns(attach_customer_po(billable, ledger), keep=("as_of",))
