"""Reading ledger tables straight from the accounting database over JDBC.

Each table is read with its declared column types, in parallel slices of a
numeric or date partition column, so no single connection carries a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receivables.sources.schemas import SCHEMAS


def read_table_jdbc(spark: SparkSession, url: str, name: str, source: str,
                    partition_column: str | None = None, lower: str | None = None,
                    upper: str | None = None, partitions: int = 64,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Ledger table ``name`` from the database relation ``source``.

    With ``partition_column`` (and its bounds) Spark opens ``partitions``
    connections, each reading one range of that column.
    """
    declared = SCHEMAS[name]
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", source)
              .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                for f in declared.fields)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load().select(*[f.name for f in declared.fields])
