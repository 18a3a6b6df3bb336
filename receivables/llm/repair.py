"""Re-Pair grammar compression of token ids, in numpy.

A block of ids is shortened in rounds: every pair of neighbouring symbols that
occurs often enough becomes a nonterminal, and each of its places is replaced. The
grammar keeps, for every nonterminal, the pair and how many ids it stands for, so
any range of ids is decoded from the symbols that cover it alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SLOTS = 1 << 15
EMPTY = np.uint64(2**64 - 1)


class Grammar(NamedTuple):
    """symbols below first_rule are ids; symbol first_rule + r stands for the two
    symbols of rules[r] and expands to lengths[r] ids."""

    symbols: np.ndarray
    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray


def _frequent_pairs(left: np.ndarray, right: np.ndarray, barrier: int, least: int) -> np.ndarray:
    """Keys left * 2^32 + right of the pairs found `least` times or more, most
    frequent first; pairs that hold the barrier don't count."""
    alphabet = np.zeros(int(max(left.max(), right.max())) + 1, np.uint32)
    alphabet[left] = 1
    alphabet[right] = 1
    known = np.flatnonzero(alphabet)
    alphabet[known] = np.arange(len(known), dtype=np.uint32)
    kind = np.uint32 if len(known) < 1 << 16 else np.uint64
    keys = alphabet[left].astype(kind) * kind(len(known)) + alphabet[right]
    keys = np.sort(keys[(left != barrier) & (right != barrier)])
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, int)
    counts = np.diff(edges)
    often = np.flatnonzero(counts >= least)
    often = often[np.argsort(-counts[often], kind="stable")]
    first, second = np.divmod(keys[edges[often]], kind(len(known)))
    return known[first].astype(np.uint64) << np.uint64(32) | known[second].astype(np.uint64)


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def compress(ids: np.ndarray, barrier: int, least: int = 9) -> Grammar:
    """Grammar of a block of ids.

    Pairs are replaced until none is found `least` times, which is when a pair saves
    more than its rule takes up, or until symbols would no longer fit in two bytes (in
    four, if the ids don't). No nonterminal holds the id `barrier`, so texts that end
    with it stay apart.
    """
    first_rule = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    most_rules = (1 << 16 if first_rule < 1 << 16 else 1 << 32) - first_rule
    while len(symbols) > 1 and len(rules) < most_rules:
        left, right = symbols[:-1], symbols[1:]
        pairs = _frequent_pairs(left, right, barrier, least)[:most_rules - len(rules)]
        if not len(pairs):
            break
        # Of pairs that share a slot the most frequent one is taken now, others in a later round.
        slots, taken = np.unique(_slot(pairs), return_index=True)
        pairs = pairs[taken]
        held, rule = np.full(SLOTS, EMPTY), np.zeros(SLOTS, np.uint32)
        held[slots] = pairs
        rule[slots] = first_rule + len(rules) + np.arange(len(pairs))
        keys = left.astype(np.uint64) << np.uint64(32) | right
        at = _slot(keys)
        places = np.flatnonzero(held[at] == keys)
        if not len(places):
            break
        # Where places follow each other without a gap, every second one is replaced.
        run = np.concatenate(([True], np.diff(places) != 1))
        since = np.arange(len(places)) - np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))
        places = places[since % 2 == 0]
        before = len(symbols)
        symbols = symbols.copy()
        symbols[places] = rule[at[places]]
        keep = np.ones(before, bool)
        keep[places + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate((rules, np.stack((pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)), 1).astype(np.uint32)))
    lengths = np.ones(len(rules), np.int64)
    for r, (a, b) in enumerate(rules.tolist()):
        lengths[r] = sum(1 if x < first_rule else lengths[x - first_rule] for x in (a, b))
    return Grammar(symbols, first_rule, rules, lengths)


def symbol_lengths(grammar: Grammar) -> np.ndarray:
    """How many ids each symbol of the block stands for."""
    nonterminal = grammar.symbols >= grammar.first_rule
    out = np.ones(len(grammar.symbols), np.int64)
    out[nonterminal] = grammar.lengths[grammar.symbols[nonterminal].astype(np.int64) - grammar.first_rule]
    return out


def decode(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids start to stop of the block, from the symbols that cover them."""
    each = symbol_lengths(grammar)
    ends = np.cumsum(each)
    stop = int(ends[-1]) if stop is None and len(ends) else min(stop or 0, int(ends[-1]) if len(ends) else 0)
    if stop <= start:
        return np.zeros(0, np.uint32)
    low, high = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop, "left")) + 1
    skipped = start - (int(ends[low - 1]) if low else 0)
    symbols, each = grammar.symbols[low:high].astype(np.int64), each[low:high]
    n = grammar.first_rule
    known = [np.arange(n, dtype=np.uint32)]
    expansions: list[np.ndarray] = []
    for a, b in grammar.rules.tolist():
        expansions.append(np.concatenate([known[0][x:x + 1] if x < n else expansions[x - n] for x in (a, b)]))
    table = np.concatenate(known + expansions)
    starts = np.concatenate((np.arange(n), n + np.cumsum(grammar.lengths) - grammar.lengths))
    ends = np.cumsum(each)
    out = table[np.repeat(starts[symbols] - (ends - each), each) + np.arange(ends[-1])]
    return out[skipped:skipped + stop - start]
