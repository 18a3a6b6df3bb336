"""Typed snapshot of the ledger.

Every table is checked against its declared schema before anything is written;
one bad table fails the whole load. Text keys and codes lose trailing blanks
(leading blanks change matches, so they stay). All tables of one load go to a
new version folder, which becomes current only when a ``_COMMITTED`` marker is
written after the last table, so a stopped load leaves the previous snapshot
readable and a rerun replaces it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from receivables.sources import tables as tb
from receivables.sources.ledger import LEDGER_TABLES, check_schema
from receivables.sources.schemas import KEY_COLUMNS, SCHEMAS

COMMITTED = "_COMMITTED"


def _mark(spark: SparkSession, path: str) -> None:
    p, fs = tb._jvm_path(spark, path)
    fs.create(p, False).close()


def load_snapshot(spark: SparkSession, ledger_dir: str, root: str | None = None,
                  names: tuple[str, ...] = LEDGER_TABLES) -> DataFrame:
    """Validates, trims and writes the ledger tables as one new snapshot version.

    Returns one row per table: rows read (counted while writing), rows written
    (counted from the committed files) and rows whose first column is NULL.
    """
    frames = {}
    for name in names:
        path = f"{ledger_dir.rstrip('/')}/{name}.parquet"
        check_schema(name, spark.read.parquet(path).schema, SCHEMAS[name])
        frames[name] = spark.read.schema(SCHEMAS[name]).parquet(path)

    base = f"{tb.table_dir(spark, 'snapshot', root)}/{tb.new_version()}"
    stats = []
    for name, df in frames.items():
        trimmed = df.withColumns({c: F.rtrim(c) for c in KEY_COLUMNS[name]})
        obs = Observation(f"read_{name}")
        trimmed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .parquet(f"{base}/{name}.parquet")
        first = SCHEMAS[name].fields[0].name
        written = spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}.parquet").agg(
            F.count("*").alias("n"), F.count_if(F.col(first).isNull()).alias("z")).first()
        stats.append((name, int(obs.get["rows"]), int(written["n"]), int(written["z"])))
    _mark(spark, f"{base}/{COMMITTED}")
    return spark.createDataFrame(
        stats, "table_name string, rows_read bigint, rows_written bigint, null_first bigint")


def current_snapshot(spark: SparkSession, root: str | None = None) -> str | None:
    """Folder of the newest committed snapshot; it reads as a ledger root."""
    base = tb.table_dir(spark, "snapshot", root)
    done = [v for v in tb.list_dirs(spark, base) if tb.exists(spark, f"{base}/{v}/{COMMITTED}")]
    return f"{base}/{done[-1]}" if done else None
