"""Reading the ledger and writing report tables and files."""

from receivables.sources.ledger import LEDGER_TABLES, Ledger, read_ledger, read_table
from receivables.sources.schemas import SCHEMAS

__all__ = ["LEDGER_TABLES", "Ledger", "SCHEMAS", "read_ledger", "read_table"]
