"""How the sources of a language differ in the words they use.

Every kept term has a smoothed share in each source and in the whole language. Terms
with the same counts in a source and in its language form one cell: their divergence is
computed once a cell, cells are ranked by it, and only those that reach the wanted ranks
are expanded to terms. Sources are compared with each other in blocks of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.storage import stored
from receivables.llm.words import LETTERS, slices, split_words

LEAST_DOCUMENTS = 30
RANKS = 50
SCALE = 1_000_000_000
BLOCK_TERMS = 4096
GROUP = ["lang", "source"]
COUNT_SCHEMA = "lang string, source string, term string, n long, documents long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term for each group of a slice of documents. The
    empty term stands for the group itself."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), LETTERS)
            terms, size = len(words.vocabulary) + 1, np.diff(words.offsets)
            doc = np.repeat(np.arange(part.num_rows), size)
            pairs, n = np.unique(doc * terms + words.codes + 1, return_counts=True)
            names = [part.column(c).dictionary_encode() for c in GROUP]
            group = names[0].indices.to_numpy() * np.int64(len(names[1].dictionary)) + names[1].indices.to_numpy()
            keys, row = np.unique(np.append(group[pairs // terms] * terms + pairs % terms, np.unique(group) * terms), return_inverse=True)
            groups, term = np.divmod(keys, terms)
            lang, source = np.divmod(groups, max(1, len(names[1].dictionary)))
            sums = [np.bincount(row[:len(n)], w, len(keys)).astype(np.int64) for w in (n, None)]
            yield pa.RecordBatch.from_pydict({
                "lang": names[0].dictionary.take(pa.array(lang)), "source": names[1].dictionary.take(pa.array(source)),
                "term": pa.concat_arrays([pa.array([""], pa.string()), words.vocabulary.cast(pa.string())]).take(pa.array(term)),
                "n": pa.array(sums[0]), "documents": pa.array(sums[1])})


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences n and documents of each term in each (lang, source), and a row with the
    empty term for every group. Null texts, languages and sources count as empty."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    return rows.mapInArrow(_count, COUNT_SCHEMA).groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, in units of 1 / SCALE, rounded down, plus one."""
    whole = lambda x: x.cast("decimal(18,0)")
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(11,0)") * (whole(n) + 5),
                               F.greatest(whole(total) + 5 * whole(terms), F.lit(1)))  # 0 without any kept terms


def _compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Sums of differing shares between all sources of a language, over one block of its terms."""
    sources = right.drop_duplicates("source").reset_index(drop=True)
    row = pd.Series(np.arange(len(sources)), sources["source"])
    codes, terms = pd.factorize(left["term"])
    shares = np.repeat(sources["unused"].to_numpy(np.int64)[:, None], len(terms), 1)
    shares[row[left["source"]].to_numpy(), codes] = left["p"]
    sums = np.stack([np.abs(shares - own).sum(1) for own in shares])
    first, second = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[first], "item": names[second], "value": sums[first, second]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, ranks: int = RANKS) -> DataFrame:
    """Ranks, for every source of a language, the other sources and its own typical terms.

    A language keeps the terms found in `least_documents` of its documents. Returns lang,
    source, part, item, value and rank (from 1, by value downwards, then by item):

    - part `pair`: every other source of the language, with the sum of differences
      between both sources' shares over all kept terms;
    - part `term`: the terms that the source uses more than its language does, with the
      difference, down to rank `ranks`.

    Null texts, languages and sources count as empty texts. Repeated rows each count, a
    source without terms is compared as well, and other columns are ignored.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))
    terms = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")
    sizes = terms.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = stored(counts.where("term = ''").select(*GROUP).join(sizes, GROUP, "left").join(languages, "lang", "left")
                    .select(*GROUP, zero("total"), zero("terms"), zero("lang_total")), "groups")
    return _typical_terms(terms, groups, ranks).unionByName(_source_pairs(terms, groups))


def _typical_terms(terms: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = (terms.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("members")).join(groups, GROUP)
             .select(*GROUP, "n", "lang_n", "members", (p - q).alias("value")).where("value > 0"))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    merged = cells.groupBy(*GROUP, "value").agg(F.sum("members").alias("members"))
    # Each value has a term at least, so values after the first `ranks` can't matter.
    before = (merged.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= ranks)
              .withColumn("before", F.sum("members").over(by_value.rowsBetween(Window.unboundedPreceding, -1)))
              .select(*GROUP, "value", F.coalesce("before", F.lit(0)).alias("before")).where(F.col("before") < ranks))
    found = terms.join(cells.select(*GROUP, "n", "lang_n", "value").join(before, [*GROUP, "value"]), [*GROUP, "n", "lang_n"])
    return (found.withColumn("place", F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("term"))).where(F.col("place") <= ranks)
            .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", (F.col("before") + F.col("place")).cast("int").alias("rank"))
            .where(F.col("rank") <= ranks))


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS))
    left = terms.join(groups, GROUP).select(*GROUP, "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                                            F.pmod(F.xxhash64("term"), blocks).alias("block"))
    right = groups.select(*GROUP, share(F.lit(0), F.col("total"), F.col("terms")).alias("unused"),
                          F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    sums = (left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block"))
            .applyInPandas(_compare, "lang string, source string, item string, value long"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
            .select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))
