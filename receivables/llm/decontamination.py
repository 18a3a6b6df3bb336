"""Finds benchmark passages in documents with a positional inverted index.

The index is divided by documents: each block of texts has the sorted hashes of its
terms and, for each term, the ascending positions where it stands. A phrase is found
by taking the positions of its rarest term and intersecting them with those of the
others, each moved by the term's place in the phrase. Blocks are written once as
Parquet rows and searched by tasks of their own, so postings are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receivables.llm.storage import new_folder
from receivables.llm.words import ALPHANUMERIC, slices, split_words

WINDOW = 10
NEAR = 10  # words between a window's rarest term and its others, at most, where they are scattered
QUERY_BYTES = 4 << 20
INDEX_SCHEMA = ("block long, doc_ids array<long>, text_hashes array<long>, n_words array<long>, "
                "terms binary, ends binary, positions binary")
MATCH_SCHEMA = "block long, place int, item_id string, start long, length long, exact boolean"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC)
            n = np.diff(words.offsets)
            own = words.vocabulary_hashes()
            order = np.argsort(own)
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            codes = rank[words.codes] if len(rank) else words.codes
            # One position stays free after each text, so no phrase runs into the next.
            places = np.argsort(codes, kind="stable")
            positions = (np.arange(len(codes)) + np.repeat(np.arange(len(n)), n)).astype(np.uint32)[places]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "text_hashes": pa.array([part.column("text_hash").to_pylist()], pa.list_(pa.int64())),
                "n_words": pa.array([n], pa.list_(pa.int64())), "terms": pa.array([own[order].tobytes()], pa.binary()),
                "ends": pa.array([np.cumsum(np.bincount(codes, minlength=len(order))).astype(np.uint32).tobytes()], pa.binary()),
                "positions": pa.array([positions.tobytes()], pa.binary())})
            block += 1


def write_index(docs: DataFrame, path: str) -> None:
    """Writes the postings of every word of every text. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lower-cased; a null text has none.
    Repeated rows are indexed as often as they occur. Other columns are ignored."""
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                F.xxhash64("text").alias("text_hash")).mapInArrow(_index, INDEX_SCHEMA).write.parquet(path)


class Phrases(NamedTuple):
    """Windows of items: window k has the terms codes[starts[k]:starts[k] + lengths[k]]."""

    terms: np.ndarray  # sorted hashes
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str]


def phrases(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
    """All runs of `window` words of the items (item_id, text); an item of fewer words is one run."""
    words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
    terms, codes = np.unique(words.hashes(), return_inverse=True)
    n = np.diff(words.offsets)
    count = np.where(n >= window, n - window + 1, np.minimum(n, 1))
    before = np.cumsum(count) - count
    starts = np.repeat(words.offsets[:-1] - before, count) + np.arange(count.sum())
    return Phrases(terms, codes, starts, np.repeat(np.minimum(n, window), count), np.repeat(np.arange(len(n)), count), [i for i, _ in items])


def _postings(block: dict, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's positions, and where those of each given term begin and end."""
    own, ends = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["ends"], np.uint32).astype(np.int64)
    at = np.searchsorted(own, terms)
    known = at < len(own)
    known[known] = own[at[known]] == terms[known]
    at = np.where(known, at, 0)
    end = np.where(known, ends[at] if len(ends) else 0, 0)
    begin = np.where(known & (at > 0), ends[at - 1] if len(ends) else 0, 0)
    return np.frombuffer(block["positions"], np.uint32).astype(np.int64), begin, end


def find_phrases(block: dict, query: Phrases, within: int | None = None) -> list[tuple[int, int, int, bool]]:
    """Matches (window, position, length, exact) in a block of the index.

    Without `within` only exact phrases are found. With it, a window also matches at
    its rarest term if every other term stands at most `within` words from there, in
    the same text.
    """
    positions, begin, end = _postings(block, query.terms)
    count, found = end - begin, []
    n = np.array(block["n_words"], np.int64) if within is not None else np.zeros(0, np.int64)
    text_of = lambda places, first=np.cumsum(n + 1) - (n + 1): np.searchsorted(first, places, "right")
    alive = np.ones(len(query.starts), bool)
    for k in range(int(query.lengths.max(initial=0))):
        inside = k < query.lengths
        alive[inside] &= count[query.codes[query.starts[inside] + k]] > 0
    for w in np.flatnonzero(alive).tolist():
        length = int(query.lengths[w])
        codes = query.codes[query.starts[w]:query.starts[w] + length]
        lists = sorted(((int(count[c]), k, c) for k, c in enumerate(codes.tolist())))
        rare = positions[begin[lists[0][2]]:end[lists[0][2]]]
        exact, near = rare - lists[0][1], rare if within is not None else rare[:0]
        for _, k, c in lists[1:]:
            others = positions[begin[c]:end[c]]
            if len(exact):
                at = np.minimum(np.searchsorted(others, exact + k), len(others) - 1)
                exact = exact[others[at] == exact + k]
            if len(near):
                at, close = np.searchsorted(others, near), np.zeros(len(near), bool)
                for side in (others[np.maximum(at - 1, 0)], others[np.minimum(at, len(others) - 1)]):
                    hit = np.flatnonzero(np.abs(side - near) <= within)
                    close[hit[text_of(side[hit]) == text_of(near[hit])]] = True
                near = near[close]
            if not len(exact) and not len(near):
                break
        found += [(w, p, length, True) for p in exact.tolist()]
        found += [(w, p, 1, False) for p in near.tolist()]
    return found


def _search(query: Phrases, within: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                block = batch.slice(r, 1).to_pylist()[0]
                n = np.array(block["n_words"], np.int64)
                first = np.cumsum(n + 1) - (n + 1)
                spans: dict[tuple, list[list[int]]] = {}
                for w, p, length, exact in sorted(find_phrases(block, query, within), key=lambda m: m[1]):
                    place = int(np.searchsorted(first, p, "right")) - 1
                    start = p - int(first[place])
                    if not exact and not 0 <= start < n[place]:
                        continue
                    held = spans.setdefault((place, int(query.items[w]), exact), [])
                    if held and start <= held[-1][1]:  # overlapping windows of one item become one span
                        held[-1][1] = max(held[-1][1], start + length)
                    else:
                        held.append([start, start + length])
                out = [(place, query.item_ids[i], a, b - a, exact) for (place, i, exact), x in spans.items() for a, b in x]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block["block"]] * len(out), pa.int64()), "place": pa.array([x[0] for x in out], pa.int32()),
                    "item_id": pa.array([x[1] for x in out], pa.string()), "start": pa.array([x[2] for x in out], pa.int64()),
                    "length": pa.array([x[3] for x in out], pa.int64()), "exact": pa.array([x[4] for x in out], pa.bool_())})
    return run


def search_index(spark: SparkSession, path: str, benchmark: DataFrame, window: int = WINDOW, within: int | None = None) -> DataFrame:
    """Spans of documents that match items: block and place of the document in the index,
    item_id (as a string), start and length in words, and whether the words are in order.

    The items are searched for in groups of about QUERY_BYTES of text, so what a task
    holds doesn't grow with the benchmark. Items without words match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, out = -(-size // QUERY_BYTES) or 1, None
    for g in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).distinct().collect()
        found = spark.read.schema(INDEX_SCHEMA).parquet(path).drop("doc_ids", "text_hashes").mapInArrow(
            _search(phrases([(r[0], r[1]) for r in rows], window), within), MATCH_SCHEMA)
        out = found if out is None else out.unionByName(found)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, within: int | None = None) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit (words inside a run of
    `window` words of an item), item_ids, the sorted items found, as strings, and near_ids,
    the other items of which all words of a run stand close together, at most `within`
    words from the rarest of them (none without `within`)."""
    spark, path = docs.sparkSession, new_folder(docs.sparkSession, "term-index")
    write_index(docs, path)
    before = Window.partitionBy("block", "place", "exact").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    items = lambda exact: F.array_sort(F.collect_set(F.when(F.col("exact") == exact, F.col("item_id"))))
    hits = (search_index(spark, path, benchmark, window, within).select("block", "place", "item_id", "exact", covered.alias("new"))
            .groupBy("block", "place").agg(F.sum(F.when(F.col("exact"), F.col("new"))).alias("n_hit"), items(True).alias("item_ids"), items(False).alias("near_ids")))
    texts = spark.read.schema(INDEX_SCHEMA).parquet(path).select("block", F.posexplode(
        F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("place", "doc"))
    none = F.array().cast("array<string>")
    return texts.join(hits, ["block", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.text_hashes").alias("text_hash"), F.col("doc.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce(F.array_except("near_ids", "item_ids"), none).alias("near_ids"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no run of `window` words of a benchmark item occurs."""
    hit = contamination(docs, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    return docs.join(hit, docs.doc_id.cast("long").eqNullSafe(hit.hit_id) & (F.xxhash64(docs.text.cast("string")) == hit.hit_hash), "left_anti")
