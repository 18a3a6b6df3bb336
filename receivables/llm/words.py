"""Words of whole texts as numpy arrays, for operators that work on Arrow batches.

A batch of texts becomes one flat array of word codes, the documents' offsets
into it, and the batch's distinct words. Texts are handled in slices of a
bounded number of bytes (one longer text is a slice of its own), so memory does
not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20

_LOWER = {b: b + 32 for b in range(65, 91)}
#: Byte table that only lower-cases A-Z; words end at ASCII white space.
BLANK_SEPARATED = bytes(_LOWER.get(b, b) for b in range(256))
#: Byte table that also turns every ASCII byte but digits and letters into a blank.
ALPHANUMERIC = bytes(
    _LOWER.get(b, b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32) for b in range(256))
#: Byte table that also turns every ASCII byte but letters into a blank.
LETTERS = bytes(_LOWER.get(b, b if b >= 128 or 97 <= b <= 122 else 32) for b in range(256))


class Words(NamedTuple):
    """Words of several texts: text i has codes[offsets[i]:offsets[i + 1]]."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word, the same in every task."""
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)

    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.vocabulary_hashes()[self.codes]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most max_bytes of text each, or one row."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, table: bytes | None = BLANK_SEPARATED) -> Words:
    """Words of each text between ASCII white space, after mapping its bytes by
    the table; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if table is not None:
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        own = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b""  # a slice shares its batch's buffer
        texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(own.translate(table))])
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    full = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(full, min_count=0).as_py():  # blanks at a text's ends leave empty parts
        kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
        offsets, flat = kept[offsets], flat.filter(full)
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), offsets, coded.dictionary)
