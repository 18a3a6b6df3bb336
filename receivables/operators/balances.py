"""Balances of ledger lines at an instant.

Two measures of what is still owed exist side by side:

* the **open balance**, total less the payments posted against the document
  (matched on document number, category and payment status), which decides
  whether a line is open at all;
* the **open amount** (``oa``/``coa``), total less the cheque lines applied to
  the invoice number through its header, which is what gets aged and billed.

They can disagree; both are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.config import Rules
from receivables.functions import as_of_lit, at_instants, code, key, money, round2, trim_key
from receivables.sources import tables

BALANCE_COLUMNS = (
    "doc_no", "line", "user_doc", "companyno", "doc_category", "doc_status",
    "arap_curency_state", "open_balance", "c_open_balance",
)


def payment_totals(payments: DataFrame, as_of, void_status: int = 11,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Payments posted up to ``as_of``, summed per (document, category, payment status).

    Live payments add ``amount``; void payments add ``orig_netamount``; both in
    base and converted currency, NULL amounts as 0. Document numbers lose
    trailing blanks only, so ' 7' and '7' stay separate groups. ``by`` names
    extra grouping columns (the instant, when several are evaluated at once).
    """
    t = as_of_lit(as_of)
    live = F.col("doc_status") != void_status
    void = F.col("doc_status") == void_status

    def total(cond, col):
        return money(F.sum(F.when(cond, F.coalesce(F.col(col), F.lit(0))).otherwise(F.lit(0))))

    return (
        payments.where(F.col("period_date").isNotNull() & (F.col("period_date") <= t))
        .groupBy(
            *by,
            key("pay_doc_no").alias("pay_doc_no"),
            code("pay_doc_category").alias("pay_doc_category"),
            F.col("doc_status"),
        )
        .agg(
            total(live, "amount").alias("total_amount"),
            total(void, "orig_netamount").alias("total_void_amount"),
            total(live, "c_amount").alias("c_total_amount"),
            total(void, "c_orig_netamount").alias("c_total_void_amount"),
        )
    )


def invoice_balances(invoices: DataFrame, totals: DataFrame, round_first: bool = False) -> DataFrame:
    """Every ledger line with its open balance in base and converted currency.

    Left join to the payment groups on trimmed document number, category
    (ignoring case) and status; a line matching several groups (' 7' and '7')
    appears once per match. All ledger columns are kept; ``doc_no``, ``line``
    and ``user_doc`` lose trailing blanks. With ``round_first`` the balances
    are rounded to cents, as the aging report tests them.
    """
    paid = totals.select(*_payment_key(), (F.col("total_amount") + F.col("total_void_amount")).alias("_paid"),
                         (F.col("c_total_amount") + F.col("c_total_void_amount")).alias("_c_paid"))
    return _balance_rows(_with_payments(invoices, paid), invoices, F.col("_paid"), F.col("_c_paid"), round_first)


def balances_at_instants(invoices: DataFrame, totals: DataFrame, instants: list[str], round_first: bool = False) -> DataFrame:
    """``invoice_balances`` at each instant from a line's invoice date on (column ``as_of``).

    ``totals`` are payments summed at the first instant that sees them. Every line is
    joined once to the sums of its document, at most one per instant, and only then
    repeated: no copy of a line is shuffled.
    """
    sums = F.struct("as_of", (F.col("total_amount") + F.col("total_void_amount")).alias("paid"),
                    (F.col("c_total_amount") + F.col("c_total_void_amount")).alias("c_paid"))
    groups = totals.groupBy("pay_doc_no", "pay_doc_category", "doc_status").agg(
        F.collect_list(sums).alias("_sums"), F.min("as_of").alias("_since"))
    # Before any of its groups has a payment, a line appears once: with the group that begins first.
    keys = _payment_key()
    earliest = F.row_number().over(Window.partitionBy("_p_doc", "_p_cat", "_p_status").orderBy("_since", "pay_doc_no")) == 1
    paid = groups.select("pay_doc_no", *keys, "_sums", "_since").withColumn("_earliest", earliest).drop("pay_doc_no")
    rows = at_instants(_with_payments(invoices, paid), instants, "inv_date").where(
        F.col("_since").isNull() | F.col("_earliest") | (F.col("_since") <= F.col("as_of")))
    so_far = lambda field: F.aggregate("_sums", F.lit(0).cast("decimal(29,4)"), lambda total, x: (
        total + F.when(x["as_of"] <= F.col("as_of"), x[field]).otherwise(0)).cast("decimal(29,4)"))
    return _balance_rows(rows, invoices, so_far("paid"), so_far("c_paid"), round_first, "as_of")


def _payment_key() -> list[Column]:
    return [trim_key("pay_doc_no").alias("_p_doc"), F.col("pay_doc_category").alias("_p_cat"), F.col("doc_status").alias("_p_status")]


def _with_payments(invoices: DataFrame, paid: DataFrame) -> DataFrame:
    return invoices.join(paid, (trim_key(invoices["doc_no"]) == paid["_p_doc"]) & (code(invoices["doc_category"]) == paid["_p_cat"])
                         & (invoices["doc_status"] == paid["_p_status"]), "left")


def _balance_rows(rows: DataFrame, invoices: DataFrame, paid: Column, c_paid: Column, round_first: bool, *also: str) -> DataFrame:
    fix, zero = round2 if round_first else money, F.lit(0)
    return rows.select(
        *[c for c in invoices.columns if c not in ("doc_no", "line", "user_doc")], *also,
        key("doc_no").alias("doc_no"),
        key("line").alias("line"),
        key("user_doc").alias("user_doc"),
        F.col("user_doc").alias("raw_user_doc"),
        fix(F.coalesce("doc_total", zero) - F.coalesce(paid, zero)).alias("open_balance"),
        fix(F.coalesce("c_doc_total", zero) - F.coalesce(c_paid, zero)).alias("c_open_balance"),
    )


def open_invoices(balances: DataFrame, as_of, rules: Rules = Rules()) -> DataFrame:
    """Lines open at ``as_of``: the balance their currency state names is positive,
    they are not void (or were voided only later), and they were invoiced by then.

    SQL three-valued logic applies: a NULL state, status, invoice date or deciding
    balance drops the line.
    """
    t = as_of_lit(as_of)
    s, st = F.col("arap_curency_state"), F.col("doc_status")
    is_open = ((s == 0) & (F.col("open_balance") > 0)) | ((s == 1) & (F.col("c_open_balance") > 0))
    not_void = (st != rules.void_status) | ((st == rules.void_status) & (F.col("updated_dte") > t))
    return balances.where(is_open & not_void & (F.col("inv_date") <= t))


def cheque_totals(open_rows: DataFrame, headers: DataFrame, cheque_lines: DataFrame,
                  as_of, instants: list[str] | None = None) -> DataFrame:
    """Cheques applied up to ``as_of`` to each open invoice number, via its headers.

    The definition joins every open line to every header with its number and
    every IV/AR cheque line of that header, then sums per trimmed number, so n
    open lines sharing a number count each cheque n times. The same totals are
    computed here without building those combinations: cheques are summed per
    header document, headers per number, and each number's header sum is
    multiplied by the count of open lines that carry it. NULL amounts are
    ignored; a number whose matched cheque amounts are all NULL gets NULL.

    With ``instants``, cheque lines carry (in column ``as_of``) the first instant that
    sees them and open lines the one they are open at, which counts all sums up to it.
    """
    t, by = as_of_lit(as_of), ("as_of",) if instants else ()
    per_doc = (
        cheque_lines.where((code("pay_doc_category") == "IV") & (code("doc_type") == "AR")
                           & (F.col("pay_apply") <= t))
        .groupBy(*by, key("pay_doc_no").alias("_h_doc"))
        .agg(F.sum("amount").alias("_s"), F.sum("c_amount").alias("_cs"))
    )
    per_number = (
        headers.select(key("doc_no").alias("_h_doc"), key("user_doc").alias("_u"))
        .join(per_doc, "_h_doc")
        .groupBy(*by, "_u")
        .agg(F.sum("_s").alias("_s"), F.sum("_cs").alias("_cs"))
    )
    numbers = open_rows.groupBy(F.col("user_doc").alias("_u"))
    if instants:  # one row per number and a count per instant, so that copies of a line add up before the shuffle
        counts = numbers.agg(*[F.count_if(F.col("as_of") == as_of_lit(i)).alias(f"_n{k}") for k, i in enumerate(instants)])
        carriers = counts.select("_u", F.inline(F.array(*[
            F.struct(as_of_lit(i).alias("as_of"), F.col(f"_n{k}").alias("_n")) for k, i in enumerate(instants)]))).where("_n > 0")
    else:
        carriers = numbers.agg(F.count("*").alias("_n"))
    for b in by:
        per_number = per_number.withColumnRenamed(b, f"_since_{b}")
    seen = [carriers[b] >= per_number[f"_since_{b}"] for b in by]
    return (
        carriers.join(per_number, [carriers["_u"] == per_number["_u"], *seen]).drop(per_number["_u"])
        .groupBy(*by, trim_key("_u").alias("invoice_no"))
        .agg(
            money(F.sum(F.col("_n") * F.col("_s"))).alias("total_paid"),
            money(F.sum(F.col("_n") * F.col("_cs"))).alias("c_total_paid"),
        )
    )


def open_amounts(open_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Open lines with ``invoice_no`` (trimmed number) and their open amounts.

    ``oa`` = round(total - cheques, 2) and ``coa`` likewise in converted
    currency; missing cheques count 0, a NULL total stays NULL.
    """
    return _less_cheques(open_rows.withColumn("invoice_no", trim_key("user_doc")).join(totals, "invoice_no", "left"))


def with_cheques(invoices: DataFrame, totals: DataFrame) -> DataFrame:
    """Each ledger line once, with the cheque totals of its number at every instant
    (``_cheques``, an entry per instant)."""
    numbers = totals.groupBy(F.col("invoice_no").alias("_c_no")).agg(
        F.collect_list(F.struct("as_of", "total_paid", "c_total_paid")).alias("_cheques"))
    return invoices.join(numbers, trim_key(invoices["user_doc"]) == numbers["_c_no"], "left").drop("_c_no")


def open_amounts_at_instants(open_rows: DataFrame) -> DataFrame:
    """``open_amounts`` of lines that carry their cheque totals (``with_cheques``)."""
    here = F.get(F.filter("_cheques", lambda c: c["as_of"] == F.col("as_of")), F.lit(0))
    return _less_cheques(open_rows.withColumns({
        "invoice_no": trim_key("user_doc"), "total_paid": here["total_paid"], "c_total_paid": here["c_total_paid"]}).drop("_cheques"))


def _less_cheques(rows: DataFrame) -> DataFrame:
    zero = F.lit(0)
    return rows.withColumns({
        "oa": round2(F.col("doc_total") - F.coalesce(F.col("total_paid"), zero)),
        "coa": round2(F.col("c_doc_total") - F.coalesce(F.col("c_total_paid"), zero)),
    })


def customer_po(orders: DataFrame) -> DataFrame:
    """The purchase order shown per document: its greatest trimmed PO text.

    Code-point order, case kept; NULLs ignored. ``po_count`` counts all rows.
    """
    return (
        orders.groupBy(key("doc_no").alias("doc_no"))
        .agg(F.max(trim_key("cust_po")).alias("cust_po"), F.count("*").alias("po_count"))
    )


def void_documents(invoices: DataFrame, void_status: int = 11) -> DataFrame:
    """Document numbers that any ledger line marks void or leaves without status."""
    st = F.col("doc_status")
    return (
        invoices.where((st == void_status) | st.isNull())
        .groupBy(key("doc_no").alias("doc_no"))
        .agg(F.count("*").alias("void_rows"), F.bool_or(st.isNull()).alias("has_null_status"))
    )


def exclude_voided(df: DataFrame, invoices: DataFrame, void_status: int = 11,
                   written: DataFrame | None = None) -> DataFrame:
    """Drop lines whose document number any ledger line marks void or leaves without status.

    This is SQL's ``doc_no NOT IN (void numbers)``: one NULL number in the void
    list removes everything, and a line with NULL number survives only when the
    list is empty. Matching numbers are removed by a shuffled anti join; the
    two NULL rules read one-row counts of the void list as scalar subqueries.

    Most void numbers have no open line. With ``written``, a table that holds every number
    of ``df`` and is cheap to read, only the void numbers found there are written and matched.
    Spark knows the size of that list, and if it is small, ``df`` is not shuffled for it.
    """
    st = F.col("doc_status")
    void = invoices.where((st == void_status) | st.isNull()).select(key("doc_no").alias("_void_doc"))
    counts = void.select(F.struct(F.count("*").alias("n"),
                                  F.count_if(F.col("_void_doc").isNull()).alias("nulls"))).scalar()
    numbers = void.where(F.col("_void_doc").isNotNull()).distinct()
    if written is not None:
        carried = written.select(F.col("doc_no").alias("_void_doc"))
        numbers = tables.materialize(numbers.join(carried, "_void_doc", "left_semi"), "void_numbers")
    kept = df.join(numbers, df["doc_no"] == F.col("_void_doc"), "left_anti")
    return kept.where((counts["nulls"] == 0) & (F.col("doc_no").isNotNull() | (counts["n"] == 0)))


def balance_columns(df: DataFrame) -> DataFrame:
    """The published columns of a balances frame."""
    return df.select(*BALANCE_COLUMNS)
