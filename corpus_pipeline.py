"""Prepares a corpus for training: filters, near-duplicate removal, packing.

Each stage takes (spark, docs, folder), where folder has the tables `labels` and
`benchmark`, and returns the documents it keeps with their columns. The last one
returns the documents' pieces with their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receivables.llm.decontamination import without_benchmark
from receivables.llm.jobs import table
from receivables.llm.near_duplicates import without_near_duplicates
from receivables.llm.packing import packed_documents
from receivables.llm.quality import good_documents
from receivables.llm.storage import stored
from receivables.llm.tokens import tokenizer_file
from receivables.llm.toxicity import fit_grammar, without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, fit_grammar(docs, table(spark, folder, "labels")))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", keep_good),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents. What each stage keeps is written
    as Parquet, which the next one reads."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
