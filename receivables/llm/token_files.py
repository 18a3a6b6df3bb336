"""Token-id files with grammar-compressed blocks.

Documents are ordered by doc_id, encoded and written as Parquet rows, one per block
of neighbouring documents. A block holds its documents' ids and lengths and the
Re-Pair grammar of their tokens (see repair), so a document or any range of tokens
is decoded without its neighbours. Spark commits the files, and a lost task writes
its blocks again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivables.llm import repair
from receivables.llm.tokens import END_ID, ids_crc32, word_encoder
from receivables.llm.words import slices

BLOCK_SCHEMA = ("shard int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule long, "
                "symbol_bytes int, symbols binary, rules binary, rule_lengths binary")
DOCUMENT_SCHEMA = "shard int, block int, doc_id long, start_in_block long, n_tokens long, ids_crc32 long"


def _write_blocks(tokenizer: str):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(part.column("text"))
                g = repair.compress(ids, barrier=END_ID)
                width = 2 if g.first_rule + len(g.rules) <= 1 << 16 else 4
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                    "n_tokens": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "doc_tokens": pa.array([np.diff(offsets)], pa.list_(pa.int64())),
                    "first_rule": pa.array([g.first_rule], pa.int64()),
                    "symbol_bytes": pa.array([width], pa.int32()),
                    "symbols": pa.array([g.symbols.astype(f"<u{width}").tobytes()], pa.binary()),
                    "rules": pa.array([g.rules.astype("<u4").tobytes()], pa.binary()),
                    "rule_lengths": pa.array([g.lengths.astype("<u8").tobytes()], pa.binary())})
                block += 1
    return blocks


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Writes the ids of every text, each followed by END_ID, in ascending doc_id order.

    A null text counts as empty. Rows without a doc_id come first; rows that share
    one are all kept, in the order of their texts' hashes. Other columns are ignored.
    """
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                 F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(_write_blocks(tokenizer), BLOCK_SCHEMA).write.parquet(path))


def block_grammar(block: dict) -> repair.Grammar:
    """The grammar in a block's row."""
    return repair.Grammar(np.frombuffer(block["symbols"], f"<u{block['symbol_bytes']}"), block["first_rule"],
                          np.frombuffer(block["rules"], "<u4").reshape(-1, 2),
                          np.frombuffer(block["rule_lengths"], "<u8").astype(np.int64))


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            block = batch.slice(k, 1).to_pylist()[0]
            ids = repair.decode(block_grammar(block))
            ends = np.cumsum(block["doc_tokens"], dtype=np.int64)
            starts = ends - block["doc_tokens"]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([block["shard"]] * len(ends), pa.int32()),
                "block": pa.array([block["block"]] * len(ends), pa.int32()),
                "doc_id": pa.array(block["doc_ids"], pa.int64()), "start_in_block": pa.array(starts),
                "n_tokens": pa.array(block["doc_tokens"], pa.int64()),
                "ids_crc32": pa.array([ids_crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it),
    n_tokens with the end id, and the CRC-32 of its decoded ids."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    starts = blocks.select("shard", "block", "n_tokens").join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.coalesce(
            F.sum("n_tokens").over(before.partitionBy("shard").orderBy("block")), F.lit(0))).alias("block_start"))
    return blocks.mapInArrow(_read_documents, DOCUMENT_SCHEMA).join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32")


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The token ids of chosen documents (doc_id, ids), with the end id. Only the symbols
    that cover a document are decoded."""
    wanted = set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                grammar, ends = block_grammar(block), np.cumsum(block["doc_tokens"], dtype=np.int64)
                found = [(i, repair.decode(grammar, end - n, end)) for i, n, end in zip(block["doc_ids"], block["doc_tokens"], ends.tolist()) if i in wanted]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([i for i, _ in found], pa.int64()),
                                                  "ids": pa.array([ids.astype(np.int64) for _, ids in found], pa.list_(pa.int64()))})

    held = F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<bigint>"))
    return spark.read.parquet(path).where(held).mapInArrow(documents, "doc_id long, ids array<long>")
