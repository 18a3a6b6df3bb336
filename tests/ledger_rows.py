"""Small ledgers built row by row for hand-worked cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from receivables.sources.ledger import LEDGER_TABLES, Ledger
from receivables.sources.schemas import SCHEMAS

AS_OF = "2024-06-30 12:00:00"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def invoice(**kw):
    """An ordinary open, overdue, shipped invoice line of 100.00, changed by ``kw``."""
    row = dict(companyno=1, subc="01", acctno="A1 ", doc_no="7", line="1", user_doc="X1",
               doc_category="IV", doc_status=21, name="ACME PARTS", doc_date=ts("2024-01-01 10:00"),
               inv_date=ts("2024-01-01 10:00"), inv_due=ts("2024-03-01 10:00"),
               post_gl_date=ts("2024-01-02 10:00"), updated_dte=None, doc_total=d(100),
               c_doc_total=d(100), curency_conv="USD", arap_curency_state=0,
               parent_doccategory=None, parent_doc_no=None, sman1_code="S1")
    row.update(kw)
    return row


def payment(**kw):
    row = dict(pay_doc_no="7", pay_doc_category="IV", doc_status=21, amount=d(0), c_amount=d(0),
               orig_netamount=d(0), c_orig_netamount=d(0), period_date=ts("2024-06-01 00:00"))
    row.update(kw)
    return row


def cheque(**kw):
    row = dict(pay_doc_no="H7", pay_doc_category="IV", doc_type="AR", amount=d(0), c_amount=d(0),
               pay_apply=ts("2024-06-01 00:00"))
    row.update(kw)
    return row


def header(**kw):
    row = dict(doc_no="H7", user_doc="X1", companyno=1, doc_status=21, hous_airbill="H1",
               mast_airbill="M1")
    row.update(kw)
    return row


def ledger(spark, **tables) -> Ledger:
    frames = {}
    for name in LEDGER_TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return Ledger(frames=frames)
