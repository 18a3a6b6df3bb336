"""Money columns: decimal(19,4) in, decimal(19,2) out, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
MONEY2 = "decimal(19,2)"


def money(col: Column) -> Column:
    """Cast to the ledger's money type."""
    return col.cast(MONEY)


def round2(col: Column) -> Column:
    """Round to cents, half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col, 2).cast(MONEY2)


def money2(col: Column) -> Column:
    """Cast an already-rounded value to the two-place money type."""
    return col.cast(MONEY2)
