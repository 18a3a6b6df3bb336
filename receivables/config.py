"""Business rules and mail routing, as frozen values passed to the operators.

Everything a deployment tunes lives here rather than inside the operators: which
status means void, which companies are left out of reminders, which customer
names mark intercompany business, the materiality threshold, and where reminder
messages go in each run mode.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Ledger status codes and the labels the aging report prints for them.
STATUS_LABELS = ((1, "Pending"), (11, "Void"), (13, "Posted(GL)"), (21, "Invoice(A/R)"))

# Age buckets of the aging report: column name, first day, last day (None = open ended).
AGE_BUCKETS = (
    ("b_00_30", 0, 30),
    ("b_31_60", 31, 60),
    ("b_61_90", 61, 90),
    ("b_91_180", 91, 180),
    ("b_181_360", 181, 360),
    ("b_over_360", 361, None),
)

# Contact role codes: a contact's ccode is searched (case-insensitively, anywhere
# in the value) for these patterns.
ROLE_PATTERNS = (
    ("to", r"SA1[0-9]"),
    ("cc", r"SA[2-9][0-9]|SA01"),
    ("from", r"SA01"),
)

RUN_MODES = ("dry-run", "test", "trial-safe", "trial", "prod")


@dataclass(frozen=True)
class Rules:
    """What counts as open, overdue and billable."""

    void_status: int = 11
    excluded_companies: tuple[int, ...] = ()
    intercompany_patterns: tuple[str, ...] = ()
    min_amount: Decimal = Decimal("1")
    unshipped_companies: tuple[int, ...] = (1, 2)
    billing_division: str = "AVA"
    billing_depart: str = "320"


@dataclass(frozen=True)
class Routing:
    """Where reminder messages go.

    ``company_contacts`` maps a company number to the desk address used as
    reply-to and printed in the statement body; ``default_contact`` serves every
    other company. ``trial_targets`` are (customer name, company) pairs matched
    exactly, case and blanks included.
    """

    company_contacts: tuple[tuple[int, str], ...] = ()
    default_contact: str = ""
    global_cc: tuple[str, ...] = ()
    test_address: str = ""
    safe_to: tuple[str, ...] = ()
    safe_cc: tuple[str, ...] = ()
    trial_targets: tuple[tuple[str, int], ...] = ()
    sender_name: str = "Accounts Receivable"
    sender_mailbox: str = ""
    subject_prefix: str = "[REMINDER] Outstanding Invoices - "


@dataclass(frozen=True)
class Settings:
    """One deployment: the reporting instant plus its rules and routing."""

    as_of: str = "2024-06-30 12:00:00"
    rules: Rules = field(default_factory=Rules)
    routing: Routing = field(default_factory=Routing)
    run_time: str = "09:05:07"
    lookup_numbers: tuple[str, ...] = ()
    statement_customer: str | None = None
    statement_company: int | None = None
    history_months: int = 12
