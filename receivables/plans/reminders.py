"""The weekly reminder run: statements, routing, rendering and the run's outputs.

overdue report -> days overdue -> one grouped aggregate per (customer name,
company) giving account, counts and totals, joined to the statement's invoice
rows rendered in bounded pages -> address book and trial flag -> sender ->
routing for the run mode -> bodies.

The statements of a run are written once to the shared folder and every sink
reads that table: the outbox (messages for a separate mailer), the statement
archive (dry runs), the run log table and its CSV. Delivery stays outside
Spark, so a retried task can never send twice.

A run is known by its ledger and label. Restarting it reuses what is committed:
its statements, its outbox and its log. Other settings under the same label are an
error, so no message is queued twice. The log says what the run did and never changes;
what the mailer reports later is kept as receipts beside it, and ``delivery_log`` shows
both together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.config import Routing, Rules, Settings
from receivables.operators import contacts as ct
from receivables.operators import render as rd
from receivables.operators import runs
from receivables.operators import statements as st
from receivables.operators.overdue import days_overdue
from receivables.plans.overdue import overdue_invoices
from receivables.sources import tables
from receivables.sources.ledger import Ledger

OUTBOX_COLUMNS = ("run_label", "customer_name", "company_no", "from_header", "to", "cc",
                  "reply_to", "subject", "envelope", "body")


def overdue_days_report(ledger: Ledger, as_of: str, rules: Rules) -> DataFrame:
    return days_overdue(overdue_invoices(ledger, as_of, rules), as_of)


def with_invoice_rows(statements: DataFrame, days: DataFrame) -> DataFrame:
    """Adds each statement's invoice rows, rendered page by page from the overdue rows."""
    rows = st.statement_rows_html(st.statement_pages(days, whole=False), rd.row_html)
    return statements.join(rows, F.struct(*[statements[k] for k in st.GROUP]) == rows["statement"], "left").select(
        *[statements[c] for c in statements.columns], rows["invoice_rows"])


def reminder_statements(ledger: Ledger, as_of: str, rules: Rules, routing: Routing,
                        with_rows: bool = False) -> DataFrame:
    """Statements with recipients' address lists and the trial flag, and (``with_rows``)
    their rendered invoice rows.

    Totals and rows both read the overdue rows, which are then written once with the
    columns that a statement needs. The rendered rows are joined last: they are the bulk
    of a statement, and no later join has to move them."""
    days = overdue_days_report(ledger, as_of, rules)
    if with_rows:
        days = tables.materialize(days.select(*st.GROUP, "acctno", *st.INVOICE_FIELDS), "statement_rows")
    book = ct.address_book(ct.contact_roles(ledger.contacts, rules))
    statements = st.flag_trial(st.attach_addresses(st.statement_totals(days), book), routing)
    return with_invoice_rows(statements, days) if with_rows else statements


STATEMENT_COLUMNS = ("customer_name", "company_no", "acctno", "invoice_count", "total_amount",
                     "currency_count", "account_count", "to_emails", "cc_emails", "from_emails",
                     "trial")


def label_key(run_label: str) -> str:
    """Folder-safe form of a run label."""
    return re.sub(r"[^0-9A-Za-z_-]+", "_", run_label).strip("_")


def ledger_key(ledger: Ledger) -> str:
    """Short stable name of the ledger a run reads, so runs of several ledgers
    sharing one work folder stay apart."""
    if not ledger.name:
        raise ValueError("a ledger that is not read from a folder as it is needs a name to keep run state")
    return hashlib.sha1(ledger.name.encode()).hexdigest()[:12]


def committed(spark: SparkSession, base: str, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The rows written under ``name`` by the first run that finished them. Only if none
    did are they made: ``rows`` may write intermediate tables of its own."""
    path = tables.committed_slices(spark, base).get(name) or tables.write_slice(spark, rows(), base, name)
    return spark.read.parquet(path)


@dataclass
class RunOutputs:
    statements: DataFrame
    log: DataFrame
    outbox: DataFrame | None
    archive: DataFrame | None


def outbox_rows(routed: DataFrame, run_label: str, routing: Routing) -> DataFrame:
    """Messages of the deliverable statements, as rows for the mailer."""
    return routed.where(~F.col("skipped")).select(
        F.lit(run_label).alias("run_label"), "customer_name", "company_no",
        F.concat(F.lit(f"{routing.sender_name} <"), F.col("from_address"), F.lit(">"))
        .alias("from_header"),
        "to", "cc", "reply_to",
        F.concat(F.lit(routing.subject_prefix), F.coalesce(F.col("customer_name"), F.lit("None")))
        .alias("subject"),
        F.concat("to", "cc").alias("envelope"),
        F.col("html").alias("body"),
    )


def reminder_run(spark: SparkSession, ledger: Ledger, settings: Settings, mode: str,
                 run_label: str, root: str | None = None, year: int | None = None) -> RunOutputs:
    """Runs one reminder run and writes its outputs under the shared folder.

    Modes: dry-run (archive bodies, no messages), test (every message to the test
    address), trial-safe (trial targets, safe addresses only), trial (trial
    targets, real contacts), prod (everyone, real contacts). A trial without
    targets, or without a safe address where it needs one, is refused before
    anything is written.
    """
    if mode not in ("dry-run", "test", "trial-safe", "trial", "prod"):
        raise ValueError(f"unknown run mode {mode!r}")
    r, as_of = settings.routing, settings.as_of
    trial = mode in ("trial", "trial-safe")
    if trial and not r.trial_targets:
        raise ValueError(f"a {mode} run needs trial targets")
    if mode == "trial-safe" and not r.safe_to:
        raise ValueError("a trial-safe run needs a safe address")
    logged_at = f"{datetime.fromisoformat(as_of).date().isoformat()} {settings.run_time}"
    year = year or datetime.fromisoformat(as_of).year
    base = tables.table_dir(spark, "runs", root) + f"/{ledger_key(ledger)}/{label_key(run_label)}"
    asked = repr((mode, settings, year))
    held = committed(spark, base, "settings", lambda: spark.createDataFrame([(asked,)], "settings string")).first()[0]
    if held != asked:
        raise ValueError(f"{run_label!r} was run with other settings; give this run a label of its own")

    def statements() -> DataFrame:
        full = st.resolve_sender(reminder_statements(ledger, as_of, settings.rules, r, with_rows=True), r)
        return full.where("trial") if trial else full

    stmts = committed(spark, base, "statements", statements)
    routed = rd.statement_file_name(st.route(stmts, mode, r), settings.run_time)
    routed = rd.render_statements(routed, year)

    outbox = archive = None
    if mode != "dry-run":
        outbox = committed(spark, base, "outbox", lambda: outbox_rows(routed, run_label, r))
    else:
        arch = routed.where(~F.col("skipped")).select(
            F.lit(run_label).alias("run_label"), "customer_name", "company_no", "file_name", "html")
        archive_path = tables.table_dir(spark, f"statement_archive/{ledger_key(ledger)}", root)
        tables.publish_partition(spark, arch, archive_path, "run_label", run_label)
        archive = tables.read_partitions(spark, archive_path, arch.schema, "run_label", run_label)

    log = runs.run_log(routed, mode, run_label, logged_at)
    table = run_log_table(ledger, run_label)
    log_path = tables.latest_version(spark, table, root) or tables.write_version(spark, log, table, root)
    written_log = spark.read.schema(log.schema).parquet(log_path)
    if latest_log_csv(spark, ledger, run_label, root) is None:
        csv_table = f"run_log_csv/{ledger_key(ledger)}/{label_key(run_label)}"
        runs.write_log_csv(written_log, tables.table_dir(spark, csv_table, root) + f"/{tables.new_version()}")
    return RunOutputs(stmts, written_log, outbox, archive)


def claim_run_label(spark: SparkSession, ledger: Ledger, labels: DataFrame, run_date: str, mode: str,
                    resume: str | None = None, root: str | None = None) -> str:
    """A label that belongs to this run alone, to be claimed before the run writes anything.

    It has the smallest number that neither the past ``labels`` (column run_label) nor a claim
    has. Runs that start at the same moment get different ones, and a claim holds even if its
    run stops at once. A stopped run is started again with its label in ``resume`` and keeps it.
    """
    claim = lambda label: tables.create_once(
        spark, f"{tables.table_dir(spark, 'run_labels', root)}/{ledger_key(ledger)}/{label_key(label)}")
    if resume:
        claim(resume)
        return resume
    mode, above = mode.strip() or "run", 0
    while True:
        for n, in runs.free_run_numbers(labels, run_date, mode, above).collect():
            if claim(label := f"{run_date} ({mode} {n})"):
                return label
        above = n


def latest_log_csv(spark: SparkSession, ledger: Ledger, run_label: str,
                   root: str | None = None) -> str | None:
    """Folder of the newest committed CSV export of a run's log."""
    return tables.latest_version(spark, f"run_log_csv/{ledger_key(ledger)}/{label_key(run_label)}",
                                 root)


def run_log_table(ledger: Ledger, run_label: str) -> str:
    return f"run_log/{ledger_key(ledger)}/{label_key(run_label)}"


def _receipts_dir(spark: SparkSession, ledger: Ledger, run_label: str, root: str | None) -> str:
    return tables.table_dir(spark, f"receipts/{ledger_key(ledger)}/{label_key(run_label)}", root)


def add_receipts(spark: SparkSession, ledger: Ledger, run_label: str, receipts: DataFrame,
                 root: str | None = None) -> None:
    """Keeps a mailer's delivery receipts for a run: run_label, customer_name, company_no,
    delivered and received_at. They are only ever added; repeated ones do no harm."""
    if tables.latest_version(spark, run_log_table(ledger, run_label), root) is None:
        raise FileNotFoundError(f"no run log for {run_label!r}")
    rows = receipts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in runs.RECEIPT_SCHEMA])
    tables.write_slice(spark, rows, _receipts_dir(spark, ledger, run_label, root), tables.new_version())


def delivery_log(spark: SparkSession, ledger: Ledger, run_label: str, root: str | None = None) -> DataFrame:
    """A run's log with what its receipts say about each pending message."""
    log = tables.read_latest(spark, run_log_table(ledger, run_label), root=root)
    if log is None:
        raise FileNotFoundError(f"no run log for {run_label!r}")
    paths = tables.committed_slices(spark, _receipts_dir(spark, ledger, run_label, root)).values()
    receipts = (spark.read.schema(runs.RECEIPT_SCHEMA).parquet(*paths) if paths
                else spark.createDataFrame([], runs.RECEIPT_SCHEMA))
    return runs.merge_receipts(log, receipts)
