"""Fingerprints of texts from prefix polynomial hashes.

The hash of every beginning of a text (an array of sums modulo a prime) gives the hash
of any span by one subtraction. A fingerprint keeps that array at few places: some that
the text around them chooses, so that they move with it, and some at fixed steps. Two
fingerprints thus tell which spans both texts have; the longest beginning in common is
located by binary search.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from receivables.llm.words import slices

PRIME = (1 << 31) - 1
BASE = 1_000_003
CHUNK = 1 << 18  # so many products of a byte and a power can be added up in 64 bits
WINDOW = 8  # bytes that decide whether the place after them is kept
PLACES = 32  # about half as many places, up to so many, are chosen by the text
MOST_PLACES = 2 * PLACES
STEPS = 16
_END = 255
_ENTRY = np.dtype([("place", "<u4"), ("hash", "<u4"), ("level", "u1")])


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate((powers, powers * np.uint64(pow(base, len(powers), PRIME)) % PRIME))
    return powers[:count]


_POWERS = _powers(BASE, CHUNK)
_INVERSES = [_powers(pow(BASE, -(1 << shift), PRIME), 1 << 16) for shift in (0, 16)]


def _shifted(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of spans as if they began at 0 and not at the given places."""
    for table, part in zip(_INVERSES, (places & 0xFFFF, places >> 16)):
        hashes = hashes * table[part] % PRIME
    return hashes


class PrefixHashes:
    """Hashes of all beginnings of `data`, which may hold several texts."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for start in range(0, len(data), CHUNK):
            part = data[start:start + CHUNK]
            sums = np.cumsum((part + np.uint64(1)) * _POWERS[:len(part)], dtype=np.uint64)
            if start:
                sums = sums % PRIME * np.uint64(pow(BASE, start, PRIME)) % PRIME + self.sums[start] % PRIME
            self.sums[start + 1:start + 1 + len(part)] = sums

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of spans: equal for equal spans, wherever they are."""
        return _shifted((self.sums[stop] % PRIME + np.uint64(PRIME) - self.sums[start] % PRIME) % PRIME, start)


def _drawn(data: np.ndarray) -> np.ndarray:
    """A number for each place from the WINDOW bytes before it."""
    windows = np.zeros(len(data) + WINDOW, np.uint64)
    for k in range(min(WINDOW, max(0, len(data) - WINDOW + 1))):
        held = np.frombuffer(data[k:k + (len(data) - k) // WINDOW * WINDOW], np.uint64)
        windows[WINDOW + k:WINDOW + k + WINDOW * len(held):WINDOW][:len(held)] = held
    return (windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def _level(size: np.ndarray, count: int) -> np.ndarray:
    """The least level at which every 2^level-th of `size` places makes at most `count`."""
    return np.ceil(np.log2(np.maximum(size / count, 1))).astype(np.uint32)


def _entries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept places of each text with their hashes, and where each text's entries start.
    The level of its first entry is the text's own."""
    size, drawn = np.diff(offsets), _drawn(data)
    levels = _level(size, PLACES)
    mask = lambda: (np.uint32(1) << levels) - np.uint32(1)
    chosen = np.flatnonzero(drawn[:len(data)] & np.repeat(mask(), size) == 0)
    text = np.searchsorted(offsets, chosen, "right") - 1
    inside = chosen - offsets[text] >= WINDOW
    chosen, text = chosen[inside], text[inside]
    while (crowded := np.bincount(text, minlength=len(size)) > MOST_PLACES).any():  # texts that repeat themselves
        levels[crowded] += 1
        inside = (drawn[chosen] & mask()[text] == 0) & (levels[text] < 32)
        chosen, text = chosen[inside], text[inside]
    step = np.int64(1) << _level(size, STEPS).astype(np.int64)
    count = -(-size // step)
    owner = np.repeat(np.arange(len(size)), count)
    regular = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * step[owner]
    regular, owner = regular[regular > 0], owner[regular > 0]
    # A place's level is the highest at which the text still chooses it; 0 if it does not.
    own = drawn[chosen]
    level = np.where(own == 0, 32, np.log2(np.maximum(own & (~own + np.uint32(1)), 1))).astype(np.uint8)
    every = np.arange(len(size))
    text = np.concatenate((every, text, owner, every))
    place = np.concatenate((np.zeros(len(size), np.int64), chosen - offsets[text[len(size):len(size) + len(chosen)]], regular, size))
    level = np.concatenate((levels, level, np.zeros(len(regular), np.uint8), np.full(len(size), _END)))
    order = np.lexsort((-level.astype(np.int64), place, text))
    order = order[np.append(True, (np.diff(text[order]) != 0) | (np.diff(place[order]) != 0))]
    out = np.empty(len(order), _ENTRY)
    text, out["place"], out["level"] = text[order], place[order], level[order]
    start = offsets[text]
    out["hash"] = PrefixHashes(data).spans(start, start + place[order])
    return out, np.searchsorted(text, np.arange(len(size) + 1))


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for part in slices(pa.RecordBatch.from_arrays([texts.fill_null("")], ["text"]), "text", CHUNK):
        column = part.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        entries, starts = _entries(data, offsets - offsets[0])
        out += [b64encode(entries[a:b].tobytes()).decode() for a, b in zip(starts[:-1], starts[1:])]
    return pa.array(out, pa.string())


class _Side(NamedTuple):
    """Entries of one fingerprint of each pair."""

    pair: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    level: np.ndarray
    starts: np.ndarray


def _side(fingerprints: list[str]) -> _Side:
    raw = [b64decode(f) for f in fingerprints]
    count = np.fromiter(map(len, raw), np.int64, len(raw)) // _ENTRY.itemsize
    held = np.frombuffer(b"".join(raw), _ENTRY)
    return _Side(np.repeat(np.arange(len(raw)), count), held["place"].astype(np.int64), held["hash"].astype(np.uint64),
                 held["level"].astype(np.int64), np.cumsum(count) - count)


def _common_beginnings(a: _Side, b: _Side, pairs: int) -> np.ndarray:
    """The last place up to which both texts of each pair are known to be equal."""
    _, in_a, in_b = np.intersect1d(a.pair << 32 | a.place, b.pair << 32 | b.place, assume_unique=True, return_indices=True)
    same = a.hash[in_a] == b.hash[in_b]
    low = np.searchsorted(a.pair[in_a], np.arange(pairs))  # place 0, where all are equal
    high = np.searchsorted(a.pair[in_a], np.arange(pairs), "right")
    while (high - low > 1).any():  # once beginnings differ, all longer ones do
        middle = (low + high) // 2
        low, high = np.where(same[middle], middle, low), np.where(same[middle], high, middle)
    return a.place[in_a][low]


def _later_spans(side: _Side, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, length and key of the spans between kept places; equal spans of a pair have equal keys."""
    pair, place, hashes = side.pair[kept], side.place[kept], side.hash[kept]
    size = np.diff(place)
    long = np.flatnonzero((np.diff(pair) == 0) & (size >= WINDOW))
    found = _shifted((hashes[long + 1] + np.uint64(PRIME) - hashes[long]) % PRIME, place[long])
    key = (found << np.uint64(32) | size[long].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return pair[long], size[long], (key ^ key >> np.uint64(32)) + pair[long].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def _likeness(one: list[str], other: list[str]) -> np.ndarray:
    if not one:
        return np.zeros(0)
    a, b = _side(one), _side(other)
    begin = _common_beginnings(a, b, len(one))
    level = np.maximum(a.level[a.starts], b.level[b.starts])
    spans = [_later_spans(s, (s.place >= begin[s.pair]) & ((s.level >= level[s.pair]) | (s.place == 0))) for s in (a, b)]
    later = [np.bincount(pair[shared], size[shared], len(one))
             for (pair, size, key), (_, _, others) in zip(spans, spans[::-1]) for shared in [np.isin(key, others)]]
    longest = np.maximum(*(s.place[np.append(s.starts[1:], len(s.place)) - 1] for s in (a, b)))
    return np.where(longest == 0, 1.0, (begin + np.minimum(*later)) / np.maximum(longest, 1))


@arrow_udf(StringType())
def _fingerprint_column(texts: pa.Array) -> pa.Array:
    return _fingerprints(texts)


@arrow_udf(DoubleType())
def _likeness_column(one: pa.Array, other: pa.Array) -> pa.Array:
    missing = [a is None or b is None for a, b in zip(one.to_pylist(), other.to_pylist())]
    found = _likeness(*(side.fill_null("AAAAAAAAAAAA").to_pylist() for side in (one, other)))
    return pa.array(found, mask=np.array(missing, bool))


def fingerprint(text: Column) -> Column:
    """A short text that equal texts share. A null text counts as empty."""
    return _fingerprint_column(text.cast("string"))


def likeness(one: Column, other: Column) -> Column:
    """How much of the longer text both have, from 0 to 1, by their fingerprints alone.

    Counts what both begin with and the spans of WINDOW bytes or more that both have
    after it, so short texts are compared by their beginnings only. Null if a
    fingerprint is null.
    """
    return _likeness_column(one, other)
