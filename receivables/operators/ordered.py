"""Running totals and values carried forward within groups of any size.

A window over a whole group sorts it in one task. Here rows are range-partitioned on
(group, order), so that a very large group spans many partitions. Each partition's part
of a group (a piece) is worked on by itself, and a small table with one row per piece
hands on what later pieces need from earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.sources import tables

PIECE = "_piece"


def _in_pieces(df: DataFrame, group: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The rows with their piece, written once, so that every later step sees the same pieces."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tables.materialize(df.repartitionByRange(n, *group, *order).withColumn(PIECE, F.spark_partition_id()), "ordered_rows")


def _so_far(group: tuple[str, ...], order: tuple[str, ...]):
    return Window.partitionBy(PIECE, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier_pieces(group: tuple[str, ...]):
    return Window.partitionBy(*group).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)


def _with_earlier(rows: DataFrame, pieces: DataFrame, group: tuple[str, ...], values: dict[str, Column]) -> DataFrame:
    """Adds to each row what the pieces before its own hand on."""
    keys = (PIECE, *group)
    earlier = pieces.select(*[F.col(k).alias(f"_of{k}") for k in keys], *[v.alias(c) for c, v in values.items()])
    match = [rows[k].eqNullSafe(earlier[f"_of{k}"]) for k in keys]
    return rows.join(earlier, match).drop(*[f"_of{k}" for k in keys])


def running_total(df: DataFrame, group: tuple[str, ...], order: tuple[str, ...], amount: str,
                  name: str = "total") -> DataFrame:
    """Adds the sum of ``amount`` over the group's rows up to each row, in ``order``.

    Nulls sort first and add nothing. Rows that tie on ``order`` are added in any order."""
    rows = _in_pieces(df, group, order)
    here = rows.withColumn(name, F.coalesce(F.sum(amount).over(_so_far(group, order)), F.lit(0)))
    pieces = rows.groupBy(PIECE, *group).agg(F.sum(amount).alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(_earlier_pieces(group)), F.lit(0))
    return _with_earlier(here, pieces, group, {"_before": before}).withColumn(
        name, F.col(name) + F.col("_before")).select(*df.columns, name)


def carried_forward(df: DataFrame, group: tuple[str, ...], order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Fills nulls of ``columns`` with the last value before them in the group, in ``order``,
    which must not tie."""
    rows = _in_pieces(df, group, order)
    here = rows.withColumns({c: F.last(c, ignorenulls=True).over(_so_far(group, order)) for c in columns})
    pieces = rows.groupBy(PIECE, *group).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in columns])
    before = {f"_before_{c}": F.last(c, ignorenulls=True).over(_earlier_pieces(group)) for c in columns}
    return _with_earlier(here, pieces, group, before).select(
        *[F.coalesce(c, f"_before_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])
