"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.llm.archives import read_index, read_records, write_archives
from receivables.llm.chat import speaker_views
from receivables.llm.decontamination import NEAR, contamination
from receivables.llm.divergence import source_divergence
from receivables.llm.fill_middle import fill_in_middle, restored
from receivables.llm.language import fit_languages, identify, piece_file
from receivables.llm.near_duplicates import near_duplicates
from receivables.llm.packing import packed_documents
from receivables.llm.quality import judged
from receivables.llm.storage import new_folder
from receivables.llm.token_files import read_token_files, write_token_files
from receivables.llm.tokens import tokenizer_file
from receivables.llm.toxicity import fit_grammar, toxicity
from receivables.llm.url_filter import judge_urls

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for testing: one of `parts` equal shares, by its doc_id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads every record back by its byte range."""
    archives = write_archives(table(spark, folder, "pages"), new_folder(spark, "archives"))
    return read_records(read_index(archives)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 4,096 tokens."""
    return packed_documents(table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links documents that share 80 % of their pairs of neighbouring words."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2).select("doc_id", "n_shingles", "component_id", "kept")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to compressed token files and reads each one's tokens back."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by rules that vote."""
    return judged(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", *(
        f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learns languages from two thirds of the documents and predicts that of all."""
    docs, out = table(spark, folder, "documents"), held_out(3, 1)
    found = identify(docs, fit_languages(docs.where(~out), piece_file()))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learns a grammar of insults from four fifths of the labels and scores all documents."""
    docs, out = table(spark, folder, "documents"), held_out(5, 0)
    found = toxicity(docs, fit_grammar(docs, table(spark, folder, "labels").where(~out)))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items, and the items whose words are only near each other."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), within=NEAR)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), F.col("near_ids").alias("near_items"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by its URL and the URLs of its aliases."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def chats_by_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Renders every conversation from each participant's side."""
    return speaker_views(table(spark, folder, "conversations"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Moves the middles of half of the documents to their ends, and rebuilds every text from the output."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(output).alias("output_sha256"), digest(restored(output, form)).alias("restored_sha256"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the words of all sources of each language."""
    return source_divergence(table(spark, folder, "documents"))
