"""The overdue report as parameterised Spark SQL text over the ledger views.

For SQL users: the ledger tables are registered as temporary views under their
own names (a missing table raises while registering) and the statement in
``spark_sql/overdue_invoices.sql`` runs with the instant bound to ``:as_of``.
It states the same plan as ``plans.overdue`` with the deployment's standard
rules written into the text.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from receivables.sources.ledger import Ledger

SQL_DIR = Path(__file__).parent / "spark_sql"
OVERDUE_TABLES = ("ar_invoices", "ar_payments", "cheque_lines", "invoice_headers", "invoice_orders")


def overdue_sql_text() -> str:
    return (SQL_DIR / "overdue_invoices.sql").read_text(encoding="utf-8")


def overdue_invoices_sql(spark: SparkSession, ledger: Ledger, as_of: str) -> DataFrame:
    """Runs the SQL text with ``as_of`` bound as a parameter (ISO text, read as
    TIMESTAMP_NTZ inside the statement)."""
    ledger.register_views(OVERDUE_TABLES)
    datetime.fromisoformat(as_of)
    return spark.sql(overdue_sql_text(), args={"as_of": as_of})
