"""The ledger: twelve tables read with declared schemas.

Tables are read lazily, each as a Parquet dataset ``<root>/<table>.parquet``
(a file or a folder of files). A table whose files lack a declared column or
store it with another type is rejected before any job runs, and a missing table
raises instead of reading as empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from receivables.sources.schemas import SCHEMAS

LEDGER_TABLES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A ledger file does not carry the declared columns and types."""


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise unless every declared column is present with the declared type."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if got != f.dataType:
            raise SchemaMismatch(f"{name}: column {f.name} is {got.simpleString()}, "
                                 f"expected {f.dataType.simpleString()}")


# Paths whose schema was checked, per Spark application: footers are read once.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """One ledger table with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    declared = SCHEMAS[name]
    seen = (spark.sparkContext.applicationId, path)
    if validate and seen not in _CHECKED:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _CHECKED.add(seen)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Ledger:
    """Lazily loaded ledger tables, by table name.

    ``Ledger.of(spark, root)`` reads from Parquet; ``Ledger(frames={...})``
    wraps frames built elsewhere (tests, other sources such as JDBC).
    """

    spark: SparkSession | None = None
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    validate: bool = True
    name: str | None = None  # tells ledgers apart where runs keep state

    @classmethod
    def of(cls, spark: SparkSession, root: str, validate: bool = True) -> "Ledger":
        return cls(spark=spark, root=root, validate=validate, name=root)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.spark is None or self.root is None:
                raise KeyError(f"ledger table {name} is not available")
            self.frames[name] = read_table(self.spark, self.root, name, self.validate)
        return self.frames[name]

    def replace(self, name: str | None = None, **frames: DataFrame) -> "Ledger":
        """A ledger with some tables swapped (for example pre-filtered invoices).
        It is another ledger: runs that keep state need its own ``name``."""
        return Ledger(self.spark, self.root, {**self.frames, **frames}, self.validate, name)

    invoices = property(lambda self: self.table("ar_invoices"))
    payments = property(lambda self: self.table("ar_payments"))
    cheque_lines = property(lambda self: self.table("cheque_lines"))
    headers = property(lambda self: self.table("invoice_headers"))
    lines = property(lambda self: self.table("invoice_lines"))
    orders = property(lambda self: self.table("invoice_orders"))
    credits = property(lambda self: self.table("credit_docs"))
    refunds = property(lambda self: self.table("ar_ap_entries"))
    credit_cheques = property(lambda self: self.table("cheque_headers"))
    order_documents = property(lambda self: self.table("order_documents"))
    customer_search = property(lambda self: self.table("customer_search"))
    contacts = property(lambda self: self.table("contacts"))

    def register_views(self, names: tuple[str, ...] = LEDGER_TABLES) -> None:
        """Register tables as temporary views under their own names, for SQL users."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


def read_ledger(spark: SparkSession, root: str, validate: bool = True) -> Ledger:
    return Ledger.of(spark, root, validate)
