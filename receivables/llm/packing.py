"""Packs documents into training sequences of a fixed number of tokens.

Texts become pieces of at most `capacity` tokens; only longer texts are cut. Pieces
are packed by their lengths alone, in groups of a bounded number of pieces that are
dealt out by place, so memory and time per task stay the same for any corpus. Within
a group a best-fit start is improved by local search: documents are moved between
underfull sequences, or exchanged one for one and two for one, as long as this
raises the sum of squared fills, which empties sequences one by one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.storage import stored
from receivables.llm.tokens import ids_crc32, word_encoder
from receivables.llm.words import slices

CAPACITY = 4096
GROUP_PIECES = 10_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Bins:
    """Sequences of one group: the lengths in each, and the sequences by free space."""

    def __init__(self, capacity: int):
        self.capacity, self.items, self.free = capacity, [], []
        self.by_free: defaultdict[int, set[int]] = defaultdict(set)
        self.gaps: list[int] = []  # free spaces that some sequence has, ascending

    def _file(self, k: int) -> None:
        if not self.by_free[self.free[k]]:
            insort(self.gaps, self.free[k])
        self.by_free[self.free[k]].add(k)

    def _unfile(self, k: int) -> None:
        self.by_free[self.free[k]].discard(k)
        if not self.by_free[self.free[k]]:
            self.gaps.pop(bisect_left(self.gaps, self.free[k]))

    def change(self, k: int, out: tuple[int, ...] = (), into: tuple[int, ...] = ()) -> None:
        self._unfile(k)
        for x in out:
            self.items[k].remove(x)
        self.items[k].extend(into)
        self.free[k] += sum(out) - sum(into)
        self._file(k)

    def open(self, length: int) -> int:
        self.items.append([length])
        self.free.append(self.capacity - length)
        self._file(len(self.items) - 1)
        return len(self.items) - 1

    def best_fit(self, length: int, but: int = -1) -> int:
        """The fullest sequence with room for the length, or -1."""
        for g in self.gaps[bisect_left(self.gaps, length):]:
            for k in self.by_free[g]:
                if k != but and self.items[k]:
                    return k
        return -1


class _Releases:
    """What underfull sequences can give up: one document or two of them, by length in total.

    `room` holds, for each length, the largest free space of a sequence that has it.
    """

    def __init__(self, bins: _Bins):
        self.bins, self.room = bins, np.full(bins.capacity + 1, -bins.capacity - 1)
        self.held: dict[int, set[int]] = {}
        self.heaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, k: int) -> None:
        if not self.bins.free[k] or not self.bins.items[k]:
            return
        items = Counter(self.bins.items[k])
        self.held[k] = set(items) | {a + b for a, n in items.items() for b in items if a != b or n > 1}
        for total in self.held[k]:
            heappush(self.heaps[total], (-self.bins.free[k], k))
            self.room[total] = max(self.room[total], self.bins.free[k])

    def remove(self, k: int) -> None:
        """Must come before the sequence changes."""
        for total in self.held.pop(k, ()):
            heap = self.heaps[total]
            while heap and not (heap[0][1] in self.held and total in self.held[heap[0][1]] and -heap[0][0] == self.bins.free[heap[0][1]]):
                heappop(heap)
            self.room[total] = -heap[0][0] if heap else -self.bins.capacity - 1

    def partner(self, length: int) -> tuple[int, tuple[int, ...]]:
        """A sequence that has room for the length once it gives up less, and what it gives up; or -1."""
        fits = self.room[:length] + np.arange(length) >= length
        total = int(fits.argmax()) if length else 0
        if not length or not fits[total]:
            return -1, ()
        k = self.heaps[total][0][1]
        items = self.bins.items[k]
        if total in items:
            return k, (total,)
        return k, next((x, total - x) for x in items if total - x in items and (2 * x != total or items.count(x) > 1))


def _emptied(bins: _Bins, releases: _Releases, source: int) -> bool:
    """Moves all it can out of a sequence, which is not among the releases: whole documents
    to others, or a document in exchange for a shorter one or for two that are shorter
    together. True if nothing is left."""
    while bins.items[source]:
        for x in sorted(set(bins.items[source]), reverse=True):
            back, k = (), bins.best_fit(x, but=source)
            if k < 0:
                k, back = releases.partner(x)
            if k >= 0:
                releases.remove(k)
                bins.change(source, (x,), back)
                bins.change(k, back, (x,))
                releases.add(k)
                break
        else:
            return False
    return True


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """A sequence number for each length (1 to capacity), using few sequences.

    Passes go over all underfull sequences, the emptiest first, and empty those they can
    into fuller ones, so every step raises the sum of squared fills. The search ends when
    the count equals its lower bound or a whole pass has emptied none.
    """
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    bins = _Bins(capacity)
    for x in lengths[order].tolist():
        k = bins.best_fit(x)
        bins.open(x) if k < 0 else bins.change(k, into=(x,))
    used, least, before = len(bins.items), -(-int(lengths.sum()) // capacity), -1
    while used > least and used != before:
        before, releases = used, _Releases(bins)
        sources = [k for g in reversed(bins.gaps) if g for k in sorted(bins.by_free[g]) if bins.items[k]]
        for k in sources:
            releases.add(k)
        for source in sources:
            if used > least and bins.items[source]:
                releases.remove(source)  # what is left here stays out of this pass
                used -= _emptied(bins, releases, source)
    # Hand the sequences' lengths back to the documents that have them.
    places = defaultdict(list)
    for number, k in enumerate(k for k, held in enumerate(bins.items) if held):
        for x in bins.items[k]:
            places[x].append(number)
    return np.fromiter((places[x].pop() for x in lengths.tolist()), np.int64, len(lengths))


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every text: doc_id, piece (from 0), start (ids of the document before
    it), length and ids_crc32.

    A text's ids end with the end id, so a null or empty text is a piece of one id.
    Repeated rows each give their own pieces. Other columns are ignored.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(part.column("text"))
                n = -(-np.diff(offsets) // capacity)
                row = np.repeat(np.arange(part.num_rows), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                low = offsets[row] + piece * capacity
                high = np.minimum(low + capacity, offsets[row + 1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * capacity, pa.int64()), "length": pa.array(high - low, pa.int64()),
                    "ids_crc32": pa.array([ids_crc32(ids[a:b]) for a, b in zip(low, high)], pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pieces, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset (the place in the sequence, gapless from 0).

    Needs the column length; all others are kept and travel along, so they must not be
    called pack_group, sequence_id or offset. Rows are dealt to groups by their place in
    the table, which should be a stored one: equal rows are spread like any others. An
    empty table stays empty.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        sequence = pack_lengths(group["length"].to_numpy(), capacity)
        group = group.assign(sequence_id=group["pack_group"].to_numpy(np.int64) << 32 | sequence)
        before = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.assign(offset=before).drop(columns="pack_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(packed, schema + ", sequence_id long, offset long"))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs whole documents: every piece with its sequence and place in it."""
    return pack(stored(tokenized_pieces(docs, tokenizer, capacity), "pieces"), capacity)
