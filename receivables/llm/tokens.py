"""Token ids of whole texts by a public tokenizer, encoded word by word.

For tokenizers of the kind of word_bpe_49k.json: they lower-case, drop white
space, never join characters across it, and take runs of letters apart from runs
of marks. The ids of a text are then the ids of its blank-separated words one
after another. Each distinct word goes through the tokenizers library once and is
then looked up, which is several times faster than encoding running text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from receivables.llm.words import BLANK_SEPARATED, split_words

END_ID = 1
CACHED_WORDS = 800_000
MARKS = ".,;:!?"
#: Words that need no normalising: small Latin letters, with one mark after them at most.
PLAIN = f"^[a-zß-öø-ÿ]+[{MARKS}]?$"
_TEXT_WORDS = 200  # words that are joined to one text for the library
_ENCODED_WORDS = 20_000  # words whose encodings are held at a time
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 1 << 10, dtype=np.uint64) | np.uint64(1)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _flat(lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.uint32)


def _word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words that are not empty."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    start, size = offsets[:-1] - offsets[0], np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(start, size)
    sums = np.add.reduceat((data + np.uint64(1)) * _FACTORS[place % len(_FACTORS)], start) + size.astype(np.uint64)
    return sums ^ sums >> np.uint64(29)


class WordEncoder:
    """Encodes columns of texts; every text ends with END_ID, a null one is empty.

    Known words lie in one Arrow array and are found by their hashes, so hundreds of
    thousands of them take some 50 bytes each.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark deals out the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._ends, self._is_mark = np.zeros((2, max(vocabulary.values()) + 1), bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._is_mark[[vocabulary[m + "</w>"] for m in MARKS]] = True
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([""], pa.large_string())  # row 0 is the end of a text
        self._hashes, self._order = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids = np.array([END_ID], np.uint32)
        self._offsets = np.array([0, 1], np.int64)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of PLAIN words and how many each has. They are encoded many at a time;
        a word is over where a token ends one and no mark follows."""
        texts = [" ".join(words[k:k + _TEXT_WORDS]) for k in range(0, len(words), _TEXT_WORDS)]
        for mark in MARKS:
            texts = [t.replace(mark, " " + mark) for t in texts]
        ids = _flat(e.ids for e in self._plain.encode_batch_fast(texts, add_special_tokens=False))
        over = self._ends[ids]
        over[:-1] &= ~self._is_mark[ids[1:]]
        return ids, np.diff(np.flatnonzero(over), prepend=-1)

    def _add(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Puts new words into the table and returns their rows."""
        plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        words, simple, ids, lengths = words.take(pa.array(order)), int(plain.sum()), [self._ids], []
        for start in range(0, len(words), _ENCODED_WORDS):
            part, known = words.slice(start, _ENCODED_WORDS).to_pylist(), min(max(simple - start, 0), _ENCODED_WORDS)
            found, size = self._encode_plain(part[:known])
            others = [e.ids for e in self._tokenizer.encode_batch_fast(part[known:], add_special_tokens=False)]
            ids += [found, _flat(others)]
            lengths += [size, np.fromiter(map(len, others), np.int64, len(others))]
        rows = np.empty(len(words), np.int64)
        rows[order] = np.arange(len(self._words), len(self._words) + len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate(ids)
        self._offsets = np.append(self._offsets, self._offsets[-1] + np.cumsum(np.concatenate(lengths)))
        by_hash = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[by_hash])
        self._hashes = np.insert(self._hashes, at, hashes[by_hash])
        self._order = np.insert(self._order, at, rows[by_hash])
        return rows

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Rows of the distinct words in the table of known words."""
        if not len(words):
            return np.zeros(0, np.int64)
        if len(self._words) > CACHED_WORDS:
            self._clear()
        hashes = _word_hashes(words)
        at = np.searchsorted(self._hashes, hashes)
        rows = np.append(self._order, 0)[at].astype(np.int64)
        new = np.flatnonzero(pc.not_equal(self._words.take(pa.array(rows)), words).to_numpy(zero_copy_only=False))
        if len(new):
            rows[new] = self._add(words.take(pa.array(new)), hashes[new])
        return rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of the texts in them."""
        special = pc.any(pc.match_substring(texts, "<|")).as_py()  # special tokens keep their case
        words = split_words(texts, table=None if special else BLANK_SEPARATED)
        known = self._look_up(words.vocabulary)
        rows = np.insert(known[words.codes], words.offsets[1:], 0)
        table = pa.LargeListArray.from_arrays(self._offsets, self._ids)
        found = table.take(pa.array(rows))
        last = words.offsets[1:] + np.arange(len(texts))
        return found.values.to_numpy(), np.append(0, found.offsets.to_numpy()[last + 1])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker: later tasks find the words of earlier ones."""
    return WordEncoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
