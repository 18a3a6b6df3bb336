"""Fill-in-the-middle examples: texts whose middle part moves to the end.

A text is cut between units, a unit being a word with the white space before it. The
texts of a batch lie one after another in blocks of BLOCK bytes, and a Fenwick tree
holds how many units and code points each block has. A cut is found by descending the
tree to its block and looking for the boundary in that block alone, for all texts of
the batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivables.llm.words import slices

BLOCK = 64
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[32, *range(9, 14)]] = True
SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


class FenwickTree:
    """Sums over leading blocks, for counts of several kinds (one row of `counts` each)."""

    def __init__(self, counts: np.ndarray):
        self.size = 1 << max(0, counts.shape[1] - 1).bit_length()
        self.sums = np.zeros((counts.shape[0], self.size + 1), np.int64)
        self.sums[:, 1:counts.shape[1] + 1] = counts
        step = 1
        while step < self.size:
            self.sums[:, 2 * step::2 * step] += self.sums[:, step:-1:2 * step]
            step *= 2

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """Counts of all kinds in the blocks before each given one."""
        found, at = np.zeros((len(self.sums), len(blocks)), np.int64), blocks.copy()
        while at.any():
            found += self.sums[:, at]  # sums[:, 0] is 0
            at &= at - 1
        return found

    def descend(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted count of the first kind: the block in which it is reached, and
        the counts of all kinds in the blocks before it."""
        at, found, step = np.zeros(len(wanted), np.int64), np.zeros((len(self.sums), len(wanted)), np.int64), self.size
        while step:
            ahead = np.minimum(at + step, self.size)
            sums = self.sums[:, ahead]
            go = (at + step <= self.size) & (found[0] + sums[0] < wanted)
            found += np.where(go, sums, 0)
            at = np.where(go, ahead, at)
            step //= 2
        return at, found


class UnitIndex:
    """Units and code points of texts that lie one after another in `data` (bytes)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        padded = np.zeros(max(1, -(-len(data) // BLOCK)) * BLOCK, np.uint8)
        padded[:len(data)] = data
        blank = _IS_BLANK[padded]
        ends = np.append(~blank[:-1] & blank[1:], False)  # a unit ends with its word
        ends[offsets[1:][np.diff(offsets) > 0] - 1] = True  # white space at the end is a unit
        ends[len(data):] = False
        starts = (padded & 0xC0) != 0x80
        starts[len(data):] = False
        self.blocks = np.stack((ends, starts)).reshape(2, -1, BLOCK)
        self.tree = FenwickTree(self.blocks.sum(2))

    def counts_before(self, places: np.ndarray) -> np.ndarray:
        """Units ended and code points begun before each place (a byte)."""
        block, rest = np.divmod(places, BLOCK)
        inside = self.blocks[:, np.minimum(block, self.blocks.shape[1] - 1)] & (np.arange(BLOCK) < rest[:, None])
        return self.tree.before(block) + inside.sum(2)

    def end_of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place after each unit (counted from 1 over all texts), and the code points before it."""
        block, (passed, chars) = self.tree.descend(units)
        ends, starts = self.blocks[:, block]
        last = (ends.cumsum(1) == (units - passed)[:, None]).argmax(1)
        return block * BLOCK + last + 1, chars + (starts & (np.arange(BLOCK) <= last[:, None])).sum(1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            offsets = offsets - offsets[0]
            index = UnitIndex(data, offsets)
            units, chars = index.counts_before(offsets)
            n = np.diff(units)
            picks = np.stack([part.column(c).to_numpy() % (n + 1) for c in ("first", "second")])
            picks.sort(axis=0)
            places, before = [], []
            for pick in picks:
                place, char = index.end_of(np.maximum(units[:-1] + pick, 1))
                places.append(np.where(pick > 0, place, offsets[:-1]))
                before.append(np.where(pick > 0, char, chars[:-1]))
            form = part.column("form")
            raw, output = data.tobytes(), []
            for kind, start, low, high, stop in zip(form.to_pylist(), offsets[:-1].tolist(), *(p.tolist() for p in places), offsets[1:].tolist()):
                if kind == PLAIN:
                    output.append(raw[start:stop])
                elif kind == PSM:
                    output.append(b"".join((b"<P>", raw[start:low], b"<S>", raw[high:stop], b"<M>", raw[low:high])))
                else:
                    output.append(b"".join((b"<S>", raw[high:stop], b"<P>", raw[start:low], b"<M>", raw[low:high])))
            plain = pc.equal(form, PLAIN).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_units": pa.array(n, pa.int64()), "form": form,
                "prefix_chars": pa.array(before[0] - chars[:-1], pa.int64(), mask=plain),
                "middle_chars": pa.array(before[1] - before[0], pa.int64(), mask=plain),
                "output": pa.array(output, pa.binary()).view(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Moves the middle of `percent` of the texts to their end.

    Returns doc_id, n_units, form, prefix_chars and middle_chars (code points) and the
    output. Form `psm` is <P>prefix<S>suffix<M>middle; `spm`, which
    `suffix_first_percent` of the moved texts have, is <S>suffix<P>prefix<M>middle.
    The cuts are any two places between units, drawn from the seed and the doc_id.

    Texts that are empty or hold a marker stay `plain`, as do the rest; their cuts are
    null. A null text counts as empty and a null doc_id draws like an empty one.
    Repeated rows give equal rows. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(marker)
    form = F.when(plain, PLAIN).when(draws[3] % 100 < suffix_first_percent, SPM).otherwise(PSM)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), form.alias("form"),
                       draws[0].alias("first"), draws[1].alias("second")).mapInArrow(_cut, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of fill_in_middle was made of."""
    def parts(first: str, second: str) -> tuple[Column, Column]:
        head = F.substring_index(output, MIDDLE, 1)
        return F.substr(F.substring_index(head, second, 1), F.lit(len(first) + 1)), F.substring_index(head, second, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix, suffix = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix = parts(SUFFIX, PREFIX)
    return (F.when(form == PSM, F.concat(prefix, middle, suffix))
            .when(form == SPM, F.concat(late_prefix, middle, late_suffix)).otherwise(output))
