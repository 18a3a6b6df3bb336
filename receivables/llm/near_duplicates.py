"""Near-duplicate documents by an inverted join of MinHash coordinates.

Texts become sets of word shingles. Documents with equal sets are one class from the
start. Each class is posted under every (coordinate, value) of its MinHash signature.
Values that only one class has are skipped, and so are a class's most frequent ones:
two classes that agree on `matches` coordinates still meet under one of the rest.
Classes that meet are compared in blocks of bounded size: first the collisions of
their whole signatures are counted, and then pairs with enough of them are confirmed
on their full sets. Classes that are connected already need no further link, so
blocks return links and never all pairs of a group.

All joins here are sort-merge joins: both sides grow with the documents, and the size
of a compressed file, or of rows made by exploding a signature, is no guide to what a
broadcast would take of the driver's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.components import connected_components
from receivables.llm.storage import stored
from receivables.llm.words import Words, slices, split_words

COORDINATES = 32
MATCHES = 16  # two sets of similarity 0.8 agree on fewer coordinates once in 10,000 times
BLOCK_CLASSES = 1000
SHARED_CLASSES = 250
BLOCK_BYTES = 16 << 20  # of text in a part
SHARED_BYTES = 4 << 20
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_SIGNATURES = "doc_id long, text_hash long, n_bytes long, n_shingles long, set_key binary, signature array<int>"


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(factor)
    return x ^ x >> np.uint64(29)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the texts' offsets in them.
    A text of fewer words than `size` has one shingle, all its words; an empty one none."""
    h, low, n = words.hashes(), words.offsets[:-1], np.diff(words.offsets)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    offsets = np.concatenate(([0], np.cumsum(count)))
    first = np.repeat(low - offsets[:-1], count) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(n, size), count)
    joined = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        more = k < length
        joined = np.where(more, joined * np.uint64(0x9E3779B97F4A7C15) + h[np.where(more, at, 0)] + np.uint64(k + 1), joined) \
            if len(h) else joined
    joined = _mixed(joined, 0xD6E8FEB86659FD93)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        joined[a:b].sort()
    new = np.ones(len(joined), bool)
    new[1:] = joined[1:] != joined[:-1]
    new[offsets[:-1][count > 0]] = True
    return joined[new], np.concatenate(([0], np.cumsum(new)))[offsets]


def _signatures(size: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets, offsets = shingle_sets(split_words(part.column("text")), size)
                n = np.diff(offsets)
                full = n > 0
                starts = offsets[:-1][full]
                low = (sets >> np.uint64(32)).astype(np.uint32)
                coordinates = np.zeros((int(full.sum()), COORDINATES), np.uint32)
                keys = np.zeros((part.num_rows, 2), np.uint64)
                if len(starts):
                    for c in range(COORDINATES):
                        coordinates[:, c] = np.minimum.reduceat(low * _MULTIPLIERS[c] + _SHIFTS[c], starts)
                    for k, factor in enumerate((0xA24BAED4963EE407, 0x9FB21C651E98DF25)):
                        keys[full, k] = np.add.reduceat(_mixed(sets, factor), starts)
                empty = pa.array(~full)
                held = np.concatenate(([0], np.cumsum(np.where(full, COORDINATES, 0)))).astype(np.int32)
                keys = pa.Array.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                    "n_bytes": pa.compute.binary_length(part.column("text")).cast(pa.int64()), "n_shingles": pa.array(n),
                    "set_key": pa.compute.if_else(empty, pa.scalar(None, pa.binary()), keys),
                    "signature": pa.ListArray.from_arrays(pa.array(held), pa.array(coordinates.ravel().view(np.int32)))})
    return run


def confirmed_links(signatures: np.ndarray, sets: np.ndarray, offsets: np.ndarray, matches: int,
                    percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a block which are connected by pairs whose
    sets share `percent` of their union, among pairs with `matches` equal coordinates."""
    size, label, links = np.diff(offsets), np.arange(len(signatures)), []
    _, codes = np.unique(sets, return_inverse=True)
    here = np.zeros(len(codes) + 1, bool)
    for x in range(1, len(signatures)):
        near = np.flatnonzero((signatures[:x] == signatures[x]).sum(1) >= matches)
        near = near[(100 * np.minimum(size[near], size[x]) >= percent * np.maximum(size[near], size[x]))]
        if not len(near):
            continue
        own, each = codes[offsets[x]:offsets[x + 1]], size[near]
        starts = np.cumsum(each) - each
        here[own] = True
        common = np.add.reduceat(here[codes[np.repeat(offsets[near] - starts, each) + np.arange(each.sum())]], starts, dtype=np.int64)
        here[own] = False
        for y in near[100 * common >= percent * (size[x] + each - common)].tolist():
            if label[y] != label[x]:
                links.append((x, y))
                label[label == label[y]] = label[x]
    return links


def _links(block: pa.Table, links: list[tuple[int, int]]) -> pa.Table:
    classes = block.column("class").combine_chunks()
    return pa.table({k: classes.take(pa.array([x[i] for x in links], pa.int64())) for i, k in enumerate("ab")})


def _signature_rows(block: pa.Table) -> np.ndarray:
    return block.column("signature").combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)


def _count(matches: int):
    def run(block: pa.Table) -> pa.Table:
        signatures, label, links = _signature_rows(block), np.arange(block.num_rows), []
        for x in range(1, len(signatures)):
            near = np.flatnonzero((signatures[:x] == signatures[x]).sum(1) >= matches)
            for other in np.unique(label[near]).tolist():
                links.append((x, int(near[label[near] == other][0])))
            label[np.isin(label, label[near])] = x
        return _links(block, links)
    return run


def _confirm(size: int, matches: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        found = [shingle_sets(split_words(part.column("text")), size) for batch in block.to_batches() for part in slices(batch, "text")]
        sets = np.concatenate([x for x, _ in found])
        offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(ends) for _, ends in found]))))
        return _links(block, confirmed_links(_signature_rows(block), sets, offsets, matches, percent))
    return run


def _clusters(links: DataFrame) -> DataFrame:
    """Every linked class with its component, the smallest class included."""
    found = connected_components(links)
    return stored(found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
                  .withColumnRenamed("node", "class"), "clusters")


def _meeting(classes: DataFrame, matches: int) -> DataFrame:
    """The classes under each posting that is in their prefix; component is the posting.
    Only signatures are compared here, so n_bytes, the size of the texts, is 0."""
    postings = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    frequent = postings.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    mine = Window.partitionBy("class")
    prefixes = stored(
        postings.join(frequent.hint("merge"), ["coordinate", "value"])
        .select("*", F.count("*").over(mine).alias("shared"), F.row_number().over(mine.orderBy("n", "coordinate")).alias("place"))
        .where(F.col("place") <= F.col("shared") - (matches - 1)).select("class", "coordinate", "value"), "postings")
    return prefixes.select("class", F.xxhash64("coordinate", "value").alias("component"), F.lit(0).cast("long").alias("n_bytes"))


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """Each class with the blocks it is compared in. Components of up to BLOCK_CLASSES
    and BLOCK_BYTES of text share blocks; a larger one is cut into parts, with a block
    for every two of them."""
    sizes = stored(clusters.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("size")).where("n > 1"), "sizes")
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_CLASSES), F.least("n", F.ceil(F.col("size") / BLOCK_BYTES))).cast("int")
    n, size = clusters.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, n // SHARED_CLASSES, size // SHARED_BYTES)))
    return clusters.join(sizes.hint("merge"), "component").select(
        "class", F.when(parts > 1, F.col("component")).alias("cluster"), F.when(parts == 1, shared).alias("bucket"),
        F.pmod(F.xxhash64("class"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    ).select("class", "cluster", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, matches: int = MATCHES) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, component_id and kept.

    Documents are linked when `100 * |A & B| >= percent * |A | B|` for their sets of
    distinct shingles of `shingle_words` words; A-Z are lower-cased and words end at
    ASCII white space. component_id is the smallest doc_id that links lead to, and
    kept is true for the document that stands for its component. A null or blank
    text has no shingles and is linked with nothing. Repeated rows are each returned;
    of rows that share doc_id and text all have the same kept. A null doc_id comes
    after all others. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("text").alias("text_hash"))
    sets = stored(rows.mapInArrow(_signatures(shingle_words), _SIGNATURES), "signatures")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    classes = stored(sets.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(place).alias("first"), F.min_by("n_bytes", place).alias("n_bytes"), F.first("signature").alias("signature")).withColumn("class", F.monotonically_increasing_id()), "classes")

    block, links = ["cluster", "bucket", "low", "high"], "a long, b long"
    signatures = classes.select("class", "signature")
    alike = _clusters(_in_blocks(_meeting(classes, matches)).join(signatures.hint("merge"), "class").groupBy(block).applyInArrow(_count(matches), links))
    alike = alike.join(classes.select("class", "n_bytes").hint("merge"), "class")
    wanted = classes.drop("n_bytes").join(alike.hint("merge"), "class").select("class", "signature", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    texts = (rows.join(wanted.hint("merge"), rows.doc_id.eqNullSafe(wanted.first_id) & (rows.text_hash == wanted.first_hash))
             .select("class", "signature", "text").dropDuplicates(["class"]))
    linked = connected_components(_in_blocks(alike).join(texts.hint("merge"), "class").groupBy(block).applyInArrow(_confirm(shingle_words, matches, percent), links))

    joined = classes.select("set_key", "first", "class").join(linked.withColumnRenamed("node", "class").hint("merge"), "class", "left").select(
        "set_key", "first", F.coalesce("component", "class").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("keeper"))
    keepers = stored(joined.join(firsts.hint("merge"), "component").select("set_key", "keeper"), "keepers")
    alone = F.col("keeper").isNull()
    return sets.join(keepers.hint("merge"), "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (alone | (F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("keeper.text_hash") == F.col("text_hash")))).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: one row of each component stays, and every
    document without words; of rows that share doc_id and text one stays, with its own
    columns, whatever these are called."""
    kept = near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id", "text_hash").distinct()
    own = "text_hash"  # a name that no column of docs has
    while own in {c.lower() for c in docs.columns}:
        own += "_"
    texts = docs.withColumn(own, F.xxhash64(F.col("text").cast("string")))
    same = texts["doc_id"].cast("long").eqNullSafe(kept["doc_id"]) & (texts[own] == kept["text_hash"])
    return texts.join(kept, same, "left_semi").dropDuplicates(["doc_id", own]).select(*docs.columns)
