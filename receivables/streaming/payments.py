"""Payment totals kept current while payment files keep arriving.

Files of ``ar_payments`` rows are read as a stream with the declared schema. A
streaming aggregation keeps the four sums per (document, category, status) in the
state store under the query's checkpoint; each micro-batch writes the groups it
changed into a folder of its own under ``updates``. A batch that is already committed
is skipped, so a batch replayed after a restart is not counted twice and restarts
resume from the checkpoint.

Every so many batches all updates until then are merged into a new version of the
``base`` table. The current totals are the latest row of each group in the base and
the updates after it, so reading them does not grow with the stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from receivables.operators.balances import payment_totals
from receivables.sources import tables
from receivables.sources.schemas import SCHEMAS

KEYS = ("pay_doc_no", "pay_doc_category", "doc_status")
SUMS = ("total_amount", "total_void_amount", "c_total_amount", "c_total_void_amount")
_SCHEMA = ("pay_doc_no string, pay_doc_category string, doc_status int, "
           + ", ".join(f"{c} decimal(19,4)" for c in SUMS) + ", batch_id long")
COMPACT_EVERY = 50


def _batch(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def start_payment_totals(spark: SparkSession, source_dir: str, work_dir: str, as_of: str,
                         files_per_batch: int = 1, available_now: bool = True,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Starts (or resumes) the stream over the Parquet files in ``source_dir``."""
    stream = (spark.readStream.schema(SCHEMAS["ar_payments"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    updates = f"{work_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not tables.committed_slices(spark, updates, only=_batch(batch_id)):
            tables.write_slice(spark, batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                               updates, _batch(batch_id))
        if (batch_id + 1) % compact_every == 0:
            compact(spark, work_dir)

    w = (payment_totals(stream, as_of).writeStream.outputMode("update")
         .option("checkpointLocation", f"{work_dir}/checkpoint")
         .foreachBatch(write_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _current_files(spark: SparkSession, work_dir: str) -> dict[str, str]:
    """The newest base, if there is one, and the updates after it, by their last batch."""
    base = sorted(tables.committed_slices(spark, f"{work_dir}/base").items())[-1:]
    return dict(base) | tables.committed_slices(spark, f"{work_dir}/updates", after=base[0][0] if base else "")


def _latest(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The latest row of each group."""
    rows = spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)
    last = F.max_by(F.struct(*SUMS, "batch_id"), "batch_id").alias("last")
    return rows.groupBy(*KEYS).agg(last).select(*KEYS, "last.*")


def compact(spark: SparkSession, work_dir: str) -> None:
    """Merges the base and all updates after it into a new base."""
    files = _current_files(spark, work_dir)
    if len(files) > 1:
        tables.write_slice(spark, _latest(spark, list(files.values())), f"{work_dir}/base", max(files))


def current_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals of each group after the last committed batch."""
    return _latest(spark, list(_current_files(spark, work_dir).values())).drop("batch_id")
