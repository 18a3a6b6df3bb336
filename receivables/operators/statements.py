"""Reminder statements: one per customer name and company, with recipients and routing.

Statements are built from the overdue report with aggregates only (count,
total, first account); the invoice list of a statement is collected once, with
only the fields a statement prints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivables.config import Routing
from receivables.functions import money2, strip_ws
from receivables.sources import tables

GROUP = ("customer_name", "company_no")
INVOICE_FIELDS = ("invoice_no", "customer_po", "document_date", "due_date",
                  "converted_invoice_total", "coa", "currency", "days_overdue")
# Order of a statement's invoices: due date, number, then the other printed
# fields, so that only identical lines can tie.
ITEM_ORDER = ("due_date", "invoice_no", "customer_po", "document_date",
              "converted_invoice_total", "coa", "currency", "days_overdue")


PAGE_SIZE = 500


def statement_pages(days: DataFrame, page_size: int = PAGE_SIZE, whole: bool = True) -> DataFrame:
    """Invoices of each statement in pages of at most ``page_size``, in statement order.

    Rows are numbered within their statement (see ``number_within_groups``),
    then grouped per (statement, page), so sorting and formatting a very large
    customer's invoices is spread over many rows and tasks. A page whose rows were
    numbered in two places is put together, which moves every row once more. Without
    ``whole`` it stays in parts, one row each, for readers that only need the order.
    """
    numbered = number_within_groups(days.select(*GROUP, *INVOICE_FIELDS), GROUP, ITEM_ORDER, with_piece=not whole)
    page = ((F.col("position") - 1) / F.lit(page_size)).cast("long")
    parts = () if whole else ("_piece",)
    return numbered.groupBy(*GROUP, page.alias("page"), *parts).agg(
        F.array_sort(F.collect_list(F.struct("position", *INVOICE_FIELDS))).alias("items"))


def statement_groups(days: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per (customer name, company) with its invoices in due-date order.

    NULL names and companies form their own groups; every row is kept. The
    list is assembled from sorted pages, so only the pages are concatenated
    per statement.
    """
    pages = statement_pages(days, page_size)
    return pages.groupBy(*GROUP).agg(F.array_sort(F.collect_list(F.struct("page", "items"))).alias("_pages")).select(
        *GROUP,
        F.flatten(F.transform("_pages", lambda p: F.transform(
            p["items"], lambda s: F.struct(*[s[c].alias(c) for c in INVOICE_FIELDS]))))
        .alias("invoices"))


def statement_rows_html(pages: DataFrame, row_html) -> DataFrame:
    """The statement's ``<tr>`` rows as one string, built page by page (or part by part).

    ``statement`` holds the name and company as one value. It also matches NULL keys, and
    a join on it finds the rows where they are instead of moving them again.
    """
    page_html = pages.select(F.struct(*GROUP).alias("statement"), F.get("items", F.lit(0))["position"].alias("first"),
                             F.array_join(F.transform("items", row_html), "").alias("html"))
    return page_html.groupBy("statement").agg(F.array_sort(F.collect_list(F.struct("first", "html"))).alias("_p")).select(
        "statement", F.array_join(F.transform("_p", lambda p: p["html"]), "").alias("invoice_rows"))


def number_within_groups(df: DataFrame, group: tuple[str, ...], order: tuple[str, ...],
                         name: str = "position", partitions: int | None = None,
                         with_piece: bool = False) -> DataFrame:
    """Numbers rows 1..n within each group in ``order`` without sorting a group in one task.

    Rows are range-partitioned on (group, order), so a very large group spans
    many partitions. Each (partition, group) piece is numbered locally; the
    pieces' sizes, a small table with one row per piece, give each piece its
    offset. The partitioned rows are written once, so that numbers and offsets
    refer to the same pieces. A piece is known by one value, which also matches NULL keys,
    so the rows stay where they were numbered when they get their offset; ``with_piece``
    keeps it as column ``_piece``. Rows tied on ``order`` get distinct numbers in an arbitrary order.
    """
    spark: SparkSession = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in (*group, *order)]
    ranged = tables.materialize(df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id()), "ranged_rows")
    rest = [c for c in df.columns if c not in group]
    rows = ranged.select(F.struct("_pid", *group).alias("_piece"), *rest)
    piece = Window.partitionBy("_piece").orderBy(*[
        F.col(f"_piece.{c}" if c in group else c).asc_nulls_first() for c in order])
    local = rows.withColumn("_local", F.row_number().over(piece))
    sizes = ranged.groupBy("_pid", *group).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.struct("_pid", *group).alias("_of"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, F.col("_piece") == F.col("_of")).select(
        *[F.col(f"_piece.{c}" if c in group else c).alias(c) for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("int").alias(name), *(["_piece"] if with_piece else []))


def statement_totals(days: DataFrame) -> DataFrame:
    """Per statement: account, counts and total, by aggregation only.

    The account is the first non-NULL one by due date then invoice number,
    stripped; ``account_count`` shows when several accounts share a name.
    """
    acct = strip_ws("acctno")
    first_order = F.when(F.col("acctno").isNotNull(), F.struct("due_date", "invoice_no"))
    return days.groupBy(*GROUP).agg(
        F.min_by(acct, first_order).alias("acctno"),
        F.count("*").alias("invoice_count"),
        money2(F.coalesce(F.sum("coa"), F.lit(0))).alias("total_amount"),
        F.count_distinct("currency").alias("currency_count"),
        F.count_distinct(acct).alias("account_count"),
    )


def flag_trial(statements: DataFrame, routing: Routing) -> DataFrame:
    """Adds ``trial``: (name, company) equals a target exactly, case and blanks included.

    The targets are a configuration list, so their size is known when the plan
    is built; they are matched with an IN list of (name, company) pairs.
    """
    pairs = sorted(set(routing.trial_targets))
    if not pairs:
        return statements.withColumn("trial", F.lit(False))
    cond = None
    for name, company in pairs:
        c = (F.col("customer_name") == name) & (F.col("company_no") == company)
        cond = c if cond is None else cond | c
    return statements.withColumn("trial", F.coalesce(cond, F.lit(False)))


def attach_addresses(statements: DataFrame, book: DataFrame) -> DataFrame:
    """Adds to/cc/from address lists of each statement's account (empty if none)."""
    wide = book.groupBy("acctno").agg(*[
        F.max(F.when(F.col("role") == r, F.col("emails"))).alias(f"{r}_emails")
        for r in ("to", "cc", "from")])
    j = statements.join(wide, "acctno", "left")
    empty = F.array().cast("array<string>")
    return j.withColumns({f"{r}_emails": F.coalesce(F.col(f"{r}_emails"), empty)
                          for r in ("to", "cc", "from")})


def company_contact(routing: Routing) -> F.Column:
    """The desk address of the statement's company, else the default."""
    if not routing.company_contacts:
        return F.lit(routing.default_contact)
    m = F.create_map(*[x for c, a in routing.company_contacts for x in (F.lit(c), F.lit(a))])
    return F.coalesce(F.try_element_at(m, F.col("company_no")), F.lit(routing.default_contact))


def resolve_sender(statements: DataFrame, routing: Routing) -> DataFrame:
    """Adds reply_to, from_address and contact_email."""
    reply = F.nullif(company_contact(routing), F.lit(""))
    first_from = F.nullif(F.try_element_at(F.col("from_emails"), F.lit(1)), F.lit(""))
    return statements.withColumns({
        "reply_to": F.coalesce(reply, F.lit(routing.sender_mailbox)),
        "from_address": F.coalesce(first_from, reply, F.lit(routing.sender_mailbox)),
    }).withColumn("contact_email", F.col("reply_to"))


def merge_cc(base: list[str] | tuple[str, ...], extra: F.Column) -> F.Column:
    """``base`` unchanged, then each ``extra`` address not yet present (ignoring case)."""
    start = F.array(*[F.lit(a) for a in base]).cast("array<string>")
    return F.aggregate(
        extra, start,
        lambda acc, x: F.when(F.exists(acc, lambda y: F.lower(y) == F.lower(x)), acc)
        .otherwise(F.concat(acc, F.array(x))))


def normalize_recipients(col: F.Column) -> F.Column:
    """Addresses stripped, blanks dropped."""
    return F.filter(F.transform(col, lambda a: strip_ws(a)), lambda a: a.isNotNull() & (a != ""))


TRIAL_MODES = ("trial", "trial-safe")


def route_columns(mode: str, routing: Routing) -> dict[str, F.Column]:
    """``skipped``, ``to`` and ``cc`` of a statement in run ``mode``.

    ``skipped`` is decided on the account's real To list, before any redirect;
    a skipped statement has no To and only its contact CC.
    """
    real_to = normalize_recipients(F.col("to_emails"))
    skipped = F.size(real_to) == 0
    empty = F.array().cast("array<string>")

    def lits(xs):
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")

    if mode == "test":
        to, cc = lits([routing.test_address]), empty
    elif mode == "trial-safe":
        to, cc = lits(routing.safe_to), F.concat(lits(routing.global_cc), lits(routing.safe_cc))
    else:
        to, cc = real_to, merge_cc(routing.global_cc, F.col("cc_emails"))
    return {"skipped": skipped, "to": F.when(skipped, empty).otherwise(to),
            "cc": F.when(skipped, F.col("cc_emails")).otherwise(cc)}


def route(statements: DataFrame, mode: str, routing: Routing) -> DataFrame:
    """Effective recipients of each statement in run ``mode``; ``trial`` and
    ``trial-safe`` keep only trial targets."""
    df = statements.where(F.col("trial")) if mode in TRIAL_MODES else statements
    return df.withColumns({"mode": F.lit(mode), **route_columns(mode, routing)})


def route_all(statements: DataFrame, modes: tuple[str, ...], routing: Routing) -> DataFrame:
    """Recipients under several modes from one pass over the statements: each
    mode's columns are built side by side and exploded into one row per mode,
    trial-only modes kept for trial targets."""
    per_mode = [F.struct(F.lit(m).alias("mode"),
                         *[c.alias(k) for k, c in route_columns(m, routing).items()])
                for m in modes]
    rows = statements.select("*", F.explode(F.array(*per_mode)).alias("_r"))
    keep = ~F.col("_r.mode").isin(*TRIAL_MODES) | F.col("trial")
    return rows.where(keep).select(*statements.columns, "_r.mode", "_r.skipped", "_r.to", "_r.cc")
