"""Runnable jobs: each takes a Spark session and the ledger folder and returns a DataFrame.

These bind the operators to one deployment's settings (``SETTINGS``): the
reporting instant, the rules and the mail routing. A deployment with other
values builds its own ``Settings`` and calls the plans directly.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivables.config import RUN_MODES, Routing, Rules, Settings
from receivables.functions import as_of_lit, month_end_instants
from receivables.operators import activity
from receivables.operators import aging as ag
from receivables.operators import audits as au
from receivables.operators import balances as bal
from receivables.operators import contacts as ct
from receivables.operators import credits as cr
from receivables.operators import followup, linked, outlook
from receivables.operators import render as rd
from receivables.operators import runs
from receivables.operators import statements as st
from receivables.operators import overdue as od
from receivables.plans import aging as plan_aging
from receivables.plans import overdue as plan_overdue
from receivables.plans import overdue_sql as plan_sql
from receivables.plans import reminders as plan_rem
from receivables.sources.ledger import Ledger
from receivables.sources.snapshot import load_snapshot
from receivables.sources.tables import materialize, table_dir, write_report

SETTINGS = Settings(
    as_of="2024-06-30 12:00:00",
    rules=Rules(
        void_status=11,
        excluded_companies=(3, 7),
        intercompany_patterns=("INTRA GROUP", "SISTER CO", "HOLDCO"),
        min_amount=Decimal("1"),
        unshipped_companies=(1, 2),
    ),
    routing=Routing(
        company_contacts=tuple((n, f"ar{n}@example.org") for n in range(1, 7)),
        default_contact="ar@example.org",
        global_cc=("audit@example.org", "DESK2@example.org"),
        test_address="test@example.org",
        safe_to=("safe@example.org",),
        safe_cc=("safecc@example.org",),
        trial_targets=(
            ("MERIDANE AERO COMPONENTS & SERVICES", 1),
            ("MERIDANE AERO COMPONENTS & SERVICES", 4),
            ("meridane aero components & services", 2),
            ("NOBODY LTD", 1),
        ),
        sender_name="Accounts Receivable",
        sender_mailbox="ar@example.org",
    ),
    run_time="09:05:07",
    lookup_numbers=("IN000100010", "IN000100123", "IN000100456", "IN000100789"),
    statement_customer="MERIDANE AERO COMPONENTS & SERVICES",
    statement_company=1,
)


def _ledger(spark: SparkSession, ledger_dir: str) -> Ledger:
    return Ledger.of(spark, ledger_dir)


def _s(settings: Settings | None) -> Settings:
    return SETTINGS if settings is None else settings


# --- balances ---------------------------------------------------------------

def payment_totals(spark, ledger_dir, settings=None) -> DataFrame:
    """Payments up to the instant per document, category and status."""
    s = _s(settings)
    return bal.payment_totals(_ledger(spark, ledger_dir).payments, s.as_of, s.rules.void_status)


def invoice_balances(spark, ledger_dir, settings=None) -> DataFrame:
    """Open balance of every ledger line at the instant."""
    s = _s(settings)
    return bal.balance_columns(plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of,
                                                       s.rules).balances)


def open_invoices_as_of(spark, ledger_dir, settings=None) -> DataFrame:
    """Ledger lines still open at the instant."""
    s = _s(settings)
    rows = plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of, s.rules).open_rows
    return rows.select(*bal.BALANCE_COLUMNS, "inv_date")


def aging_open_invoices(spark, ledger_dir, settings=None) -> DataFrame:
    """Open lines by the aging report's test on cent-rounded balances."""
    s = _s(settings)
    rows = plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of, s.rules,
                                   round_first=True).open_rows
    return rows.select(*bal.BALANCE_COLUMNS, "inv_date")


def cheque_totals(spark, ledger_dir, settings=None) -> DataFrame:
    """Cheques applied to each open invoice number up to the instant."""
    s = _s(settings)
    return plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of, s.rules).cheques


def open_amounts(spark, ledger_dir, settings=None) -> DataFrame:
    """Open amount of each open line: total less its number's cheques."""
    s = _s(settings)
    amounts = plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of, s.rules).amounts
    return amounts.select("doc_no", "line", "invoice_no", "companyno", "oa", "coa")


def customer_po(spark, ledger_dir, settings=None) -> DataFrame:
    """The purchase order shown per invoice document."""
    return bal.customer_po(_ledger(spark, ledger_dir).orders)


def void_documents(spark, ledger_dir, settings=None) -> DataFrame:
    """Document numbers excluded from reminders as void or without status."""
    s = _s(settings)
    return bal.void_documents(_ledger(spark, ledger_dir).invoices, s.rules.void_status)


# --- overdue report ---------------------------------------------------------

def overdue_report(spark, ledger_dir, settings=None) -> DataFrame:
    """The overdue report as a lazy plan (not written)."""
    s = _s(settings)
    return plan_overdue.overdue_invoices(_ledger(spark, ledger_dir), s.as_of, s.rules)


def overdue_invoices(spark, ledger_dir, settings=None) -> DataFrame:
    """Flagship: the overdue report at the instant, written as a table and read back."""
    return write_report(spark, overdue_report(spark, ledger_dir, settings), "overdue_invoices")


def invoice_lookup(spark, ledger_dir, settings=None) -> DataFrame:
    """Balances and open amounts of the configured invoice numbers."""
    s = _s(settings)
    return plan_overdue.invoice_lookup(_ledger(spark, ledger_dir), s.as_of, s.lookup_numbers,
                                       s.rules)


def open_items(spark, ledger_dir, settings=None) -> DataFrame:
    """Open items with a positive balance, six-column shape."""
    s = _s(settings)
    return plan_overdue.open_items(_ledger(spark, ledger_dir), s.as_of, s.rules)


def overdue_days(spark, ledger_dir, settings=None) -> DataFrame:
    """Days overdue of each overdue invoice at the run date."""
    s = _s(settings)
    return od.days_overdue(overdue_report(spark, ledger_dir, s), s.as_of).select(
        "company_no", "customer_name", "invoice_no", "due_date", "days_overdue")


def overdue_days_quantiles(spark, ledger_dir, settings=None) -> DataFrame:
    """Approximate median and 90th percentile of days overdue per company."""
    return od.overdue_days_quantiles(overdue_days(spark, ledger_dir, settings))


def customer_summary(spark, ledger_dir, settings=None) -> DataFrame:
    """Overdue exposure per customer name across companies."""
    return od.customer_summary(overdue_report(spark, ledger_dir, settings))


def overdue_customers(spark, ledger_dir, settings=None) -> DataFrame:
    """Distinct names of customers with anything overdue."""
    return od.overdue_customers(overdue_report(spark, ledger_dir, settings))


def preview_customers(spark, ledger_dir, settings=None) -> DataFrame:
    """First fifteen overdue customer names in sorted order."""
    return od.preview_customers(overdue_report(spark, ledger_dir, settings), 15)


def single_customer_statement(spark, ledger_dir, settings=None) -> DataFrame:
    """Overdue rows of the configured customer and company."""
    s = _s(settings)
    return od.select_statements(overdue_report(spark, ledger_dir, s), s.statement_customer,
                                s.statement_company)


def overdue_by_currency(spark, ledger_dir, settings=None) -> DataFrame:
    """Overdue exposure per company and converted currency."""
    return od.overdue_by_currency(overdue_report(spark, ledger_dir, settings))


# --- credits ----------------------------------------------------------------

def _history(spark, ledger_dir, s):
    from receivables.plans.aging import credit_history
    return credit_history(_ledger(spark, ledger_dir), s.as_of)


def credit_refund_events(spark, ledger_dir, settings=None) -> DataFrame:
    """Refunds paid out of each credit, as dated changes."""
    s = _s(settings)
    led = _ledger(spark, ledger_dir)
    return cr.credit_refunds(led.credits, led.refunds, s.as_of)


def credit_application_events(spark, ledger_dir, settings=None) -> DataFrame:
    """Cheque applications of each credit as dated changes."""
    s = _s(settings)
    led = _ledger(spark, ledger_dir)
    return cr.credit_applications(led.credits, led.credit_cheques, s.as_of)


def credit_events(spark, ledger_dir, settings=None) -> DataFrame:
    """All dated changes of all credits."""
    return _history(spark, ledger_dir, _s(settings)).events


def credit_changes(spark, ledger_dir, settings=None) -> DataFrame:
    """Credit events summed per credit key, totals and change time."""
    return _history(spark, ledger_dir, _s(settings)).changes


def credit_running_balance(spark, ledger_dir, settings=None) -> DataFrame:
    """Running balance of each credit after and before each change."""
    return _history(spark, ledger_dir, _s(settings)).running


def credit_event_ranks(spark, ledger_dir, settings=None) -> DataFrame:
    """Changes tagged before/after the instant, ranked nearest first."""
    s = _s(settings)
    r = cr.credit_event_ranks(_history(spark, ledger_dir, s).running, s.as_of)
    return r.select(*cr.CREDIT_KEY, "change_date", "change_amount", "row_tag", "rank_after",
                    "rank_on_or_before")


def credit_balance_as_of(spark, ledger_dir, settings=None) -> DataFrame:
    """Unapplied balance of each credit at the instant."""
    return _history(spark, ledger_dir, _s(settings)).balances


def credit_balance_crosscheck(spark, ledger_dir, settings=None) -> DataFrame:
    """History-based credit balance checked against its closed form."""
    s = _s(settings)
    h = _history(spark, ledger_dir, s)
    return cr.credit_balance_crosscheck(h.changes, h.balances, s.as_of)


def unapplied_credits_by_account(spark, ledger_dir, settings=None) -> DataFrame:
    """Unapplied credit balance per account at the instant."""
    return cr.unapplied_by_account(_history(spark, ledger_dir, _s(settings)).balances)


def open_credits(spark, ledger_dir, settings=None) -> DataFrame:
    """Ledger lines of credits still holding a balance."""
    s = _s(settings)
    lines = cr.open_credits(_history(spark, ledger_dir, s).balances,
                            _ledger(spark, ledger_dir).invoices)
    return lines.select("companyno", F.rtrim("acctno").alias("acctno"),
                        F.rtrim("doc_no").alias("doc_no"), F.rtrim("line").alias("line"),
                        F.trim("user_doc").alias("invoice_no"), "post_gl_date", "open_balance")


# --- aging ------------------------------------------------------------------

def invoice_aging_buckets(spark, ledger_dir, settings=None) -> DataFrame:
    """Open amount of each open invoice line in six age buckets."""
    s = _s(settings)
    return plan_aging.aging_inputs(_ledger(spark, ledger_dir), s.as_of, s.rules).invoice_aging


def credit_aging_buckets(spark, ledger_dir, settings=None) -> DataFrame:
    """Unapplied credit balances in six age buckets."""
    s = _s(settings)
    return plan_aging.aging_inputs(_ledger(spark, ledger_dir), s.as_of, s.rules).credit_aging


def all_open_items(spark, ledger_dir, settings=None) -> DataFrame:
    """Open invoice lines and open credit lines together."""
    s = _s(settings)
    return plan_aging.all_open_items(plan_aging.aging_inputs(_ledger(spark, ledger_dir),
                                                             s.as_of, s.rules))


def unshipped_invoices(spark, ledger_dir, settings=None) -> DataFrame:
    """Invoice numbers with priced lines but no airbill."""
    s = _s(settings)
    led = _ledger(spark, ledger_dir)
    return ag.unshipped_invoices(led.headers, led.lines, s.rules.unshipped_companies)


def sales_order_lineage(spark, ledger_dir, settings=None) -> DataFrame:
    """Sales-order number behind each ledger line."""
    led = _ledger(spark, ledger_dir)
    return ag.sales_order_lineage(led.invoices, led.order_documents)


def sales_region_lookup(spark, ledger_dir, settings=None) -> DataFrame:
    """Sales region of each account and sub-ledger used by the ledger."""
    led = _ledger(spark, ledger_dir)
    return ag.sales_region_lookup(led.invoices, led.customer_search)


def aging_report(spark, ledger_dir, settings=None) -> DataFrame:
    """The aging report as a lazy plan (not written)."""
    s = _s(settings)
    return plan_aging.aging_detail(_ledger(spark, ledger_dir), s.as_of, s.rules)


def ar_aging_report(spark, ledger_dir, settings=None) -> DataFrame:
    """AR aging detail at the instant, written and published as view ``ar_aging_report``."""
    df = write_report(spark, aging_report(spark, ledger_dir, settings), "ar_aging_report")
    df.createOrReplaceTempView("ar_aging_report")
    return df


def excluded_aging_items(spark, ledger_dir, settings=None) -> DataFrame:
    """Open items the aging report hides as intercompany or not shipped."""
    s = _s(settings)
    return plan_aging.aging_detail(_ledger(spark, ledger_dir), s.as_of, s.rules,
                                   drop_flagged=False)


def aging_summary_by_customer(spark, ledger_dir, settings=None) -> DataFrame:
    """Aging totals per company and customer code."""
    return ag.aging_summary(aging_report(spark, ledger_dir, settings), "company_no",
                            "key_cust_code", "customer_name")


def aging_summary_by_company_region(spark, ledger_dir, settings=None) -> DataFrame:
    """Aging totals per company and (trimmed, upper-cased) sales region."""
    r = aging_report(spark, ledger_dir, settings).withColumn(
        "sales_region", F.upper(F.trim("sales_region")))
    return r.groupBy("company_no", "sales_region").agg(
        *ag.aging_sum_columns(), F.count("*").alias("item_count"),
        F.count_distinct("key_cust_code").alias("customers"))


def aging_by_salesperson(spark, ledger_dir, settings=None) -> DataFrame:
    """Aging totals per salesperson."""
    r = aging_report(spark, ledger_dir, settings)
    g = r.groupBy("salesperson").agg(*ag.aging_sum_columns(), F.count("*").alias("item_count"),
                                     F.count_distinct("key_cust_code").alias("customers"))
    return ag.over_90(g).select("salesperson", "oa", *ag.BUCKETS, "over_90", "item_count",
                                "customers")


def aging_month_end_series(spark, ledger_dir, settings=None) -> DataFrame:
    """Aging totals per company at each of the last twelve month ends."""
    s = _s(settings)
    instants = month_end_instants(s.as_of, s.history_months)
    series = plan_aging.aging_series(_ledger(spark, ledger_dir), instants, s.rules)
    return ag.aging_summary(series, "as_of_day", "company_no")


# --- contacts and statements ------------------------------------------------

def contact_roles(spark, ledger_dir, settings=None) -> DataFrame:
    """Billing-desk contacts of each account with their roles."""
    s = _s(settings)
    return ct.contact_roles(_ledger(spark, ledger_dir).contacts, s.rules)


def address_book(spark, ledger_dir, settings=None) -> DataFrame:
    """Distinct addresses per account and role."""
    return ct.address_book(contact_roles(spark, ledger_dir, settings))


def _days(spark, ledger_dir, s):
    return plan_rem.overdue_days_report(_ledger(spark, ledger_dir), s.as_of, s.rules)


def _statements(spark, ledger_dir, s, with_rows=False):
    return plan_rem.reminder_statements(_ledger(spark, ledger_dir), s.as_of, s.rules, s.routing,
                                        with_rows)


def statement_groups(spark, ledger_dir, settings=None) -> DataFrame:
    """One statement per customer name and company with its invoices in due-date order."""
    return st.statement_groups(_days(spark, ledger_dir, _s(settings)))


def reminder_statements(spark, ledger_dir, settings=None) -> DataFrame:
    """One reminder statement per customer name and company."""
    return _statements(spark, ledger_dir, _s(settings)).select(*plan_rem.STATEMENT_COLUMNS)


def resolve_sender(spark, ledger_dir, settings=None) -> DataFrame:
    """Reply-to and From address of each statement."""
    s = _s(settings)
    return st.resolve_sender(_statements(spark, ledger_dir, s), s.routing).select(
        "customer_name", "company_no", "reply_to", "from_address", "contact_email")


def merged_cc(spark, ledger_dir, settings=None) -> DataFrame:
    """CC list of each statement: global copies then the account's CC contacts."""
    s = _s(settings)
    return _statements(spark, ledger_dir, s).select(
        "customer_name", "company_no",
        st.merge_cc(s.routing.global_cc, F.col("cc_emails")).alias("cc"))


def routed_recipients(spark, ledger_dir, settings=None) -> DataFrame:
    """Effective To and CC of every statement under each run mode."""
    s = _s(settings)
    return st.route_all(_statements(spark, ledger_dir, s), RUN_MODES, s.routing).select(
        "mode", "customer_name", "company_no", "skipped", "to", "cc")


def statement_invoice_rows(spark, ledger_dir, settings=None) -> DataFrame:
    """Display values of each invoice line printed on a statement, numbered in order."""
    s = _s(settings)
    numbered = st.number_within_groups(_days(spark, ledger_dir, s), st.GROUP, st.ITEM_ORDER)
    item = F.struct(*[F.col(c) for c in st.INVOICE_FIELDS])
    d = rd.invoice_display(item)
    return numbered.select("customer_name", "company_no", "position",
                           *[v.alias(k) for k, v in d.items()])


def statement_pages(spark, ledger_dir, settings=None) -> DataFrame:
    """Statement bodies in stored pages of 50 invoices, so that no row grows with its customer."""
    s, size = _s(settings), 50
    days = materialize(_days(spark, ledger_dir, s), "statement_rows")
    totals = st.resolve_sender(st.statement_totals(days).withColumn("from_emails", F.array().cast("array<string>")), s.routing).select(
        *[F.col(c).alias(f"_{c}") for c in st.GROUP], F.col("invoice_count").alias("statement_count"), "total_amount", "contact_email")
    pages = st.statement_pages(days, size).withColumn("page", (F.col("page") + 1).cast("int"))
    joined = pages.join(totals, [pages[c].eqNullSafe(totals[f"_{c}"]) for c in st.GROUP])
    return write_report(spark, joined.select(
        *st.GROUP, "page", F.ceil(F.col("statement_count") / size).cast("int").alias("pages"),
        F.get("items", F.lit(0))["position"].alias("first_position"), F.element_at("items", -1)["position"].alias("last_position"),
        F.size("items").alias("invoice_count"), rd.page_html().alias("html")), "statement_pages")


def next_run_label(spark, ledger_dir, settings=None) -> DataFrame:
    """The next free label of each run mode, for the reporting day and the week before it."""
    day = F.lit(_s(settings).as_of[:10]).cast("date")
    modes = F.explode(F.array(*[F.lit(m) for m in (*RUN_MODES, "")]))
    wanted = spark.range(2).select((day - (F.col("id") * 7).cast("int")).alias("run_date"), modes.alias("mode"))
    return runs.next_run_labels(spark.read.parquet(f"{ledger_dir}/reminder_log.parquet"), wanted)


def rendered_statements(spark, ledger_dir, settings=None) -> DataFrame:
    """Full HTML body of every statement."""
    s = _s(settings)
    stmts = st.resolve_sender(_statements(spark, ledger_dir, s, with_rows=True), s.routing)
    year = int(s.as_of[:4])
    return rd.render_statements(stmts, year).select(
        "customer_name", "company_no", "invoice_count", "total_amount", "contact_email", "html")


def compact_statement(spark, ledger_dir, settings=None) -> DataFrame:
    """Older six-column statement layout with its own subject and balance total."""
    s = _s(settings)
    return rd.render_compact(statement_groups(spark, ledger_dir, s), int(s.as_of[:4]))


def statement_file_name(spark, ledger_dir, settings=None) -> DataFrame:
    """Archive file name of each statement at the configured run time."""
    s = _s(settings)
    return rd.statement_file_name(_days(spark, ledger_dir, s).select(*st.GROUP).distinct(), s.run_time)


def largest_statements(spark, ledger_dir, settings=None) -> DataFrame:
    """The ten statements with the most overdue invoices (a top-10 report)."""
    stmts = _statements(spark, ledger_dir, _s(settings))
    order = [F.col("invoice_count").desc(), F.col("total_amount").desc(),
             F.col("customer_name").asc_nulls_last(), F.col("company_no").asc_nulls_last()]
    top = stmts.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_name", "company_no", "invoice_count", "total_amount")


def statements_without_address(spark, ledger_dir, settings=None) -> DataFrame:
    """Statements whose account has no To address."""
    return _statements(spark, ledger_dir, _s(settings)).where(F.size("to_emails") == 0).select(
        "customer_name", "company_no", "acctno", "invoice_count", "total_amount",
        (F.size("cc_emails") > 0).alias("has_cc"))


def trial_target_statements(spark, ledger_dir, settings=None) -> DataFrame:
    """Statements on the trial list."""
    return _statements(spark, ledger_dir, _s(settings)).where(F.col("trial")).select(
        "customer_name", "company_no", "invoice_count", "total_amount")


# --- reminder runs ----------------------------------------------------------

def run_label(settings: Settings, mode: str) -> str:
    return f"{settings.as_of[:10]} ({mode} 1)"


def _run(spark, ledger_dir, mode, settings=None, **kw):
    s = _s(settings)
    return plan_rem.reminder_run(spark, _ledger(spark, ledger_dir), s, mode, run_label(s, mode), **kw)


def reminder_run_prod(spark, ledger_dir, settings=None) -> DataFrame:
    """Production run: outbox of real messages plus the run log."""
    return _run(spark, ledger_dir, "prod", settings).log


def reminder_run_dry_run(spark, ledger_dir, settings=None) -> DataFrame:
    """Dry run: archives every body, sends nothing, logs intended recipients."""
    return _run(spark, ledger_dir, "dry-run", settings).log


def reminder_run_test(spark, ledger_dir, settings=None) -> DataFrame:
    """Test run: every deliverable statement goes to the test address only."""
    return _run(spark, ledger_dir, "test", settings).log


def reminder_run_trial_safe(spark, ledger_dir, settings=None) -> DataFrame:
    """Trial targets only, every message to the internal safe addresses."""
    return _run(spark, ledger_dir, "trial-safe", settings).log


def reminder_run_trial(spark, ledger_dir, settings=None) -> DataFrame:
    """Trial targets only, sent to their real contacts."""
    return _run(spark, ledger_dir, "trial", settings).log


def outbox_messages(spark, ledger_dir, settings=None) -> DataFrame:
    """Messages of the production run, as queued for the mailer."""
    return _run(spark, ledger_dir, "prod", settings).outbox


def statement_archive(spark, ledger_dir, settings=None) -> DataFrame:
    """Archived statement bodies of the dry run."""
    return _run(spark, ledger_dir, "dry-run", settings).archive


def run_log_csv(spark, ledger_dir, settings=None) -> DataFrame:
    """The dry run's log written as CSV and parsed back as text."""
    s = _s(settings)
    _run(spark, ledger_dir, "dry-run", s)
    csv_dir = plan_rem.latest_log_csv(spark, _ledger(spark, ledger_dir), run_label(s, "dry-run"))
    return runs.read_log_csv(spark, csv_dir)


def trial_summary(spark, ledger_dir, settings=None) -> DataFrame:
    """How the trial targets fare on a dry run of the whole population."""
    s = _s(settings)
    return runs.trial_summary(_run(spark, ledger_dir, "dry-run", s).log, s.routing)


# --- series, audits, loads --------------------------------------------------

def overdue_month_end_series(spark, ledger_dir, settings=None) -> DataFrame:
    """Overdue count and amount per company at each of the last twelve month ends."""
    s = _s(settings)
    instants = month_end_instants(s.as_of, s.history_months)
    series = plan_overdue.overdue_series(_ledger(spark, ledger_dir), instants, s.rules)
    return series.groupBy("as_of", "company_no").agg(
        F.count("*").alias("invoice_count"),
        F.sum("coa").cast("decimal(19,2)").alias("coa_total"),
        F.count_distinct("customer_name").alias("customers"))


def shared_invoice_numbers(spark, ledger_dir, settings=None) -> DataFrame:
    """Invoice numbers carried by several open ledger rows."""
    s = _s(settings)
    rows = plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of, s.rules).open_rows
    return au.shared_invoice_numbers(rows)


def payment_status_mismatch(spark, ledger_dir, settings=None) -> DataFrame:
    """Payment groups reaching a document but no ledger line of its status."""
    s = _s(settings)
    led = _ledger(spark, ledger_dir)
    return au.payment_status_mismatch(
        bal.payment_totals(led.payments, s.as_of, s.rules.void_status), led.invoices)


def balance_oa_disagreement(spark, ledger_dir, settings=None) -> DataFrame:
    """Open lines whose payment-based balance and cheque-based open amount differ."""
    s = _s(settings)
    return au.balance_oa_disagreement(
        plan_overdue.open_lines(_ledger(spark, ledger_dir), s.as_of, s.rules).amounts)


def key_padding_audit(spark, ledger_dir, settings=None) -> DataFrame:
    """NULL and blank-padding counts of the text keys the reports trim."""
    led = _ledger(spark, ledger_dir)
    return au.key_padding_audit({t: led.table(t) for t, _ in au.PADDED_KEYS})


def ledger_snapshot_load(spark, ledger_dir, settings=None) -> DataFrame:
    """Validates and writes a typed, right-trimmed snapshot of the twelve ledger tables."""
    return load_snapshot(spark, ledger_dir)


def overdue_invoices_sql(spark, ledger_dir, settings=None) -> DataFrame:
    """The overdue report run as parameterised SQL over the ledger views."""
    s = _s(settings)
    return plan_sql.overdue_invoices_sql(spark, _ledger(spark, ledger_dir), s.as_of)


def ar_aging_publish(spark, ledger_dir, settings=None) -> DataFrame:
    """Writes the instant's aging report into the history table, replacing that instant only."""
    s = _s(settings)
    led = _ledger(spark, ledger_dir)
    history = table_dir(spark, f"aging_history/{plan_rem.ledger_key(led)}")
    return plan_aging.publish_aging(spark, aging_report(spark, ledger_dir, s), history, s.as_of)


def net_exposure_by_account(spark, ledger_dir, settings=None) -> DataFrame:
    """Overdue open amount per account against its unapplied credit, and the net.

    Both sides are summed by one grouped aggregate over their union, keyed by
    the account trimmed at both ends; amounts are in base currency.
    """
    s = _s(settings)
    overdue = overdue_report(spark, ledger_dir, s).select(
        F.trim("acctno").alias("acctno"), F.lit(1).alias("_n"), F.col("oa").alias("_oa"),
        F.lit(None).cast("decimal(19,2)").alias("_cr"))
    credits = _history(spark, ledger_dir, s).balances.where(F.col("open_balance") < 0).select(
        F.trim("acctno").alias("acctno"), F.lit(0).alias("_n"),
        F.lit(None).cast("decimal(19,2)").alias("_oa"), F.col("open_balance").alias("_cr"))
    zero = F.lit(0)
    g = overdue.unionByName(credits).groupBy("acctno").agg(
        F.sum("_n").cast("long").alias("overdue_invoices"),
        F.coalesce(F.sum("_oa"), zero).cast("decimal(19,2)").alias("overdue_oa"),
        F.coalesce(F.sum("_cr"), zero).cast("decimal(19,2)").alias("unapplied"))
    return g.withColumn("net", (F.col("overdue_oa") + F.col("unapplied")).cast("decimal(19,2)"))


# --- follow-up --------------------------------------------------------------

def overdue_changes(spark, ledger_dir, settings=None) -> DataFrame:
    """What changed in the overdue report since the run a week before the instant."""
    s = _s(settings)
    week_before = str(datetime.fromisoformat(s.as_of) - timedelta(days=7))
    instants = [week_before, s.as_of]
    reports = materialize(plan_overdue.overdue_series(_ledger(spark, ledger_dir), instants, s.rules), "two_overdue_reports")
    return followup.overdue_changes(*(reports.where(F.col("as_of") == as_of_lit(t)) for t in instants))


def reminder_escalation(spark, ledger_dir, settings=None) -> DataFrame:
    """How often each customer with an overdue statement has already been reminded, and since when."""
    s = _s(settings)
    log = spark.read.parquet(f"{ledger_dir}/reminder_log.parquet")
    return followup.reminder_escalation(_statements(spark, ledger_dir, s), log, s.as_of)


def payment_delay_by_account(spark, ledger_dir, settings=None) -> DataFrame:
    """How late each account usually pays its invoices."""
    s, ledger = _s(settings), _ledger(spark, ledger_dir)
    return followup.payment_delay_by_account(ledger.invoices, ledger.payments, s.as_of, s.rules.void_status)


def reminder_response(spark, ledger_dir, settings=None) -> DataFrame:
    """What customers paid in the week after each reminder run."""
    s, ledger = _s(settings), _ledger(spark, ledger_dir)
    log = spark.read.parquet(f"{ledger_dir}/reminder_log.parquet")
    return followup.reminder_response(log, ledger.invoices, ledger.payments, s.rules.void_status)


def credit_application_plan(spark, ledger_dir, settings=None) -> DataFrame:
    """Which unapplied credit should pay which overdue invoice."""
    s = _s(settings)
    return followup.credit_application_plan(_history(spark, ledger_dir, s).balances, overdue_report(spark, ledger_dir, s))


def account_activity(spark, ledger_dir, settings=None) -> DataFrame:
    """Each account's invoices, payments and credits of the month with a running balance."""
    s, ledger = _s(settings), _ledger(spark, ledger_dir)
    return activity.account_activity(ledger.invoices, ledger.payments, _history(spark, ledger_dir, s).events,
                                     s.as_of[:8] + "01", s.as_of, s.rules.void_status)


def loss_allowance(spark, ledger_dir, settings=None) -> DataFrame:
    """What each company should set aside for receivables that will stay unpaid, by their age."""
    s, ledger = _s(settings), _ledger(spark, ledger_dir)
    now = datetime.fromisoformat(s.as_of)
    # The same day a year ago; 29 February becomes the 28th.
    before = now.replace(year=now.year - 1, day=28 if (now.month, now.day) == (2, 29) else now.day)
    return outlook.loss_allowance(ledger.invoices, ledger.payments, str(before), s.as_of, s.rules.void_status)


def late_payment_risk(spark, ledger_dir, settings=None) -> DataFrame:
    """How likely each invoice not yet due is to be paid late."""
    s, ledger = _s(settings), _ledger(spark, ledger_dir)
    return outlook.late_payment_risk(ledger.invoices, ledger.payments, s.as_of, s.rules.void_status)


def linked_accounts(spark, ledger_dir, settings=None) -> DataFrame:
    """Which accounts are one customer, and what that customer owes overdue in all."""
    ledger = _ledger(spark, ledger_dir)
    return linked.linked_accounts(ledger.invoices, ledger.contacts, overdue_report(spark, ledger_dir, settings))
