"""Report tables under the shared work folder.

Tables are append-only sets of committed versions: every write goes to a new
folder ``<table>/<version>`` and becomes visible when Spark's job commit writes
``_SUCCESS`` there. Readers take the newest committed version, so a stopped
run leaves the previous version readable and a rerun replaces it whole.
Nothing is deleted; retention of old versions is left to the storage policy.
Tables are compressed with Zstandard, as statement bodies repeat much of their text.

Keyed outputs written in slices (the outbox) use one folder per slice attempt;
a slice with a committed attempt is never written again, so restarts neither
lose nor repeat rows.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from receivables.session import shared_dir

SUCCESS = "_SUCCESS"
CODEC = "zstd"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return fs.exists(p)


def create_once(spark: SparkSession, path: str) -> bool:
    """Creates an empty file unless there is one. Of callers at the same moment one gets True.

    Hadoop's local file system looks and creates in two steps, so a local path is created
    by the operating system instead, in one."""
    p, fs = _jvm_path(spark, path)
    if fs.getScheme() == "file":
        fs.mkdirs(p.getParent())
        return spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile()
    try:
        fs.create(p, False).close()
        return True
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def table_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or shared_dir(spark)).rstrip('/')}/receivables/{name}"


def new_version() -> str:
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    base = table_dir(spark, name, root)
    done = [v for v in list_dirs(spark, base) if exists(spark, f"{base}/{v}/{SUCCESS}")]
    return f"{base}/{done[-1]}" if done else None


def write_version(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns its folder."""
    path = f"{table_dir(spark, name, root)}/{new_version()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=CODEC)
    return path


def read_latest(spark: SparkSession, name: str, schema: StructType | None = None,
                root: str | None = None) -> DataFrame | None:
    path = latest_version(spark, name, root)
    if path is None:
        return None
    r = spark.read if schema is None else spark.read.schema(schema)
    return r.parquet(path)


def write_report(spark: SparkSession, df: DataFrame, name: str,
                 root: str | None = None) -> DataFrame:
    """Write a report as a new version of its table and return the written rows.

    Reading back cuts the lineage: later steps start from the table, not from
    the ledger scans.
    """
    path = write_version(spark, df, name, root)
    return spark.read.schema(df.schema).parquet(path)


def publish_partition(spark: SparkSession, df: DataFrame, path: str, column: str, value: str) -> None:
    """Writes ``df`` as the newest version of the partition ``column = value`` of the table at ``path``.

    Readers (``read_partitions``) follow a version once its write has committed, so
    a write that fails leaves the rows before it in place, and a report without rows
    replaces them. Other partitions stay. Rewriting the same rows changes nothing
    that a reader sees."""
    df.drop(column).write.parquet(f"{path}/{_partition(spark, column, value)}/version={new_version()}", compression=CODEC)


def _partition(spark: SparkSession, column: str, value: str) -> str:
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return f"{column}={escape(value)}"


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str,
                    value: str | None = None) -> DataFrame:
    """The current rows of a table of published partitions, or of the one ``column = value``."""
    wanted = [_partition(spark, column, value)] if value is not None else list_dirs(spark, path)
    current = []
    for partition in wanted:
        done = [v for v in list_dirs(spark, f"{path}/{partition}") if exists(spark, f"{path}/{partition}/{v}/{SUCCESS}")]
        current += [f"{path}/{partition}/{done[-1]}"] if done else []
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*current).select(*schema.names)


def committed_slices(spark: SparkSession, base: str, after: str = "", only: str | None = None) -> dict[str, str]:
    """Slice id -> folder of its first committed attempt, under ``base``; of ids that sort
    after ``after``, or of ``only`` one."""
    out: dict[str, str] = {}
    for d in list_dirs(spark, base):
        sid, _, _ = d.partition("~")
        wanted = sid == only if only else sid > after
        if wanted and sid not in out and exists(spark, f"{base}/{d}/{SUCCESS}"):
            out[sid] = f"{base}/{d}"
    return out


def write_slice(spark: SparkSession, df: DataFrame, base: str, slice_id: str) -> str:
    """Write one slice as a new attempt folder ``<slice_id>~<attempt>``."""
    path = f"{base}/{slice_id}~{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path, compression=CODEC)
    return path


def materialize(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Writes an intermediate result once (one Spark job) under the shared folder
    and returns it read back, so later steps that use it twice do not evaluate
    its plan twice and start from the written files."""
    spark = df.sparkSession
    path = f"{table_dir(spark, f'intermediate/{name}', root)}/{new_version()}"
    df.write.mode("errorifexists").parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)
