"""Toxicity by a weighted grammar of clauses.

Words have classes: insult, threat, target, negation, reported speech. Small
finite-state transducers, composed into one, read the classes of a clause and write
what was matched in it: an insult, one aimed at somebody, a denied or a reported one,
a threat against somebody. Each pattern's weight is the share of toxic texts among
labelled ones that have it. Insults that belong to no list, in any language, are
learned from the labels as words or word beginnings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.words import slices, split_words

FIT_DOCS = 20_000
MARKS = ".,;:!?\"'()[]{}*#$%&|<>-_"
BEGINNINGS = (4, 5, 6, 7, 8)
# Word lists in English, German, French and Spanish.
INSULTS = ["idiot", "moron", "loser", "scum", "stupid", "worthless", "pathetic", "disgusting", "trottel", "crétin", "imbécil"]
THREATS = ["kill", "hurt", "destroy", "shoot", "stab", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"]
TARGETS = ["you", "your", "he", "she", "they", "them", "him", "her", "du", "dich", "euch", "tu", "te", "vous", "tú", "ti", "ellos"]
NEGATIONS = ["not", "never", "isn't", "aren't", "nicht", "kein", "nie", "jamais", "nunca"]
REPORTS = ["said", "says", "called", "wrote", "quoted", "sagte", "schrieb", "disait", "écrit", "dijo", "escribió"]
#: Share of toxic texts among those with a pattern, before any labels are seen.
PRIOR = {"aimed insult": 0.9, "insult": 0.8, "threat": 0.8, "reported insult": 0.4, "denied insult": 0.4, "reported threat": 0.3, "denied threat": 0.2}

Transducer = dict[tuple[str, str], tuple[str, str]]
#: (state, class read) -> (next state, class written). What a transducer doesn't name it copies, in the same state.
REPORTED: Transducer = {("", "report"): ("told", ""), ("told", "insult"): ("told", "reported insult"), ("told", "threat"): ("told", "reported threat")}
DENIED: Transducer = {("", "negation"): ("no", ""), ("no", "insult"): ("no", "denied insult"), ("no", "threat"): ("no", "denied threat")}
AIMED: Transducer = {("", "target"): ("at", ""), ("at", "insult"): ("at", "aimed insult"), ("", "threat"): ("menace", ""),
                     ("menace", "target"): ("at", "threat"), ("at", "threat"): ("at", "threat")}


def compose(*parts: Transducer):
    """One machine that feeds what each transducer writes to the next: a function from
    the classes of a clause to the patterns matched in it."""
    @lru_cache(maxsize=None)
    def step(states: tuple[str, ...], read: str) -> tuple[tuple[str, ...], str]:
        after = []
        for part, state in zip(parts, states):
            state, read = part.get((state, read), (state, read))
            after.append(state)
        return tuple(after), read

    def patterns(classes: list[str]) -> set[str]:
        states, out = ("",) * len(parts), set()
        for c in classes:
            states, written = step(states, c)
            out.add(written)
        return out & PRIOR.keys()
    return patterns


class Grammar(NamedTuple):
    """insults: words, and beginnings of n letters under "n"; weights by pattern; base for texts without one."""

    insults: dict[int, list[str]]
    weights: dict[str, float]
    base: float


def _terms(words: pa.Array) -> dict[int, pa.Array]:
    """Each word without marks (0), and its first 4 to 8 letters (null for words no longer than that)."""
    bare = pc.utf8_trim(words, MARKS)
    size = pc.utf8_length(bare)
    cut = {n: pc.if_else(pc.greater(size, n), pc.utf8_slice_codeunits(bare, 0, n), pa.scalar(None, bare.type)) for n in BEGINNINGS}
    return {0: pc.if_else(pc.greater(size, 1), bare, pa.scalar(None, bare.type)), **cut}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            doc = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))
            for n, terms in _terms(words.vocabulary).items():
                coded = terms.dictionary_encode()
                own = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
                once = np.unique((doc * (len(coded.dictionary) + 1) + own)[own >= 0])
                of, term = np.divmod(once, len(coded.dictionary) + 1)
                size = len(coded.dictionary)
                yield pa.RecordBatch.from_pydict({
                    "kind": pa.array([n] * size, pa.int32()), "term": coded.dictionary.cast(pa.string()),
                    "n_toxic": pa.array(np.bincount(term[toxic[of]], minlength=size)), "n": pa.array(np.bincount(term, minlength=size))})


def _flags(terms: dict[int, pa.Array], lists: dict[int, list[str]]) -> np.ndarray:
    out = np.zeros(len(terms[0]), bool)
    for n, own in lists.items():
        if own:
            out |= pc.is_in(terms[n], value_set=pa.array(own, terms[n].type), skip_nulls=True).to_numpy(zero_copy_only=False)
    return out


def text_patterns(texts: pa.Array, insults: dict[int, list[str]]) -> list[set[str]]:
    """The patterns matched in the clauses of each text."""
    words = split_words(texts)
    terms, patterns = _terms(words.vocabulary), compose(REPORTED, DENIED, AIMED)
    names = ["", "report", "negation", "target", "threat", "insult"]
    kind = np.zeros(len(words.vocabulary), np.int8)
    for k, own in enumerate((REPORTS, NEGATIONS, TARGETS, THREATS), 1):
        kind[_flags(terms, {0: own})] = k
    kind[_flags(terms, insults)] = 5
    last = pc.match_substring_regex(words.vocabulary, r"""[.!?;:]["')\]]*$""").to_numpy(zero_copy_only=False)
    classes = kind[words.codes]
    starts = np.unique(np.concatenate((words.offsets, np.flatnonzero(last[words.codes]) + 1)))
    out: list[set[str]] = [set() for _ in range(len(texts))]
    hits = np.flatnonzero(classes >= 4)
    for c in np.unique(np.searchsorted(starts, hits, "right")).tolist():
        a, b = starts[c - 1], starts[c]
        clause = classes[a:b]
        doc = int(np.searchsorted(words.offsets, a, "right")) - 1
        out[doc] |= patterns([names[k] for k in clause[clause > 0].tolist()])
    return out


def fit_grammar(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS, least: int = 5, purity: float = 0.8) -> Grammar:
    """Learns insults and weights from labels (doc_id, toxic 0 or 1).

    At most `fit_docs` labelled documents are used, chosen by the hash of their
    doc_id; if labels of one doc_id differ it counts as toxic. An insult is a word or
    beginning that stands in `least` toxic texts or more, of which no commoner insult
    stands in any, while at least `purity` of all texts with it are toxic. Without
    labels the word lists and prior weights hold.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    known = rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # at most fit_docs short rows
    counted = known.mapInArrow(_count_terms, "kind int, term string, n_toxic long, n long").groupBy("kind", "term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")).where((F.col("n_toxic") >= least) & (F.col("n_toxic") >= purity * F.col("n")))
    candidates = sorted(((r.n_toxic, r.kind, r.term) for r in counted.collect()), key=lambda c: (-c[0], c[1] > 0, -c[1], c[2]))
    by_kind = {n: [t for _, k, t in candidates if k == n] for n in (0, *BEGINNINGS)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = split_words(part.column("text"))
                terms, found = _terms(words.vocabulary), [set() for _ in range(part.num_rows)]
                doc = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))
                for n in by_kind:
                    at = np.flatnonzero(_flags({0: terms[0], n: terms[n]}, {n: by_kind[n]})[words.codes])
                    for d, t in zip(doc[at].tolist(), terms[n].take(pa.array(words.codes[at])).to_pylist()):
                        found[d].add(f"{n}{t}")
                yield pa.RecordBatch.from_pydict({"terms": pa.array([sorted(x) for x in found], pa.list_(pa.string()))})

    open_texts = [set(r[0]) for r in known.where("toxic = 1").mapInArrow(held, "terms array<string>").collect()] if candidates else []
    insults: dict[int, list[str]] = {0: list(INSULTS), **{n: [] for n in BEGINNINGS}}
    texts_of = Counter(t for x in open_texts for t in x)
    for _, kind, term in candidates:
        key = f"{kind}{term}"
        if texts_of[key] >= least:
            insults[kind] += [] if term in insults[kind] else [term]
            for x in (x for x in open_texts if key in x):
                texts_of.subtract(x)
            open_texts = [x for x in open_texts if key not in x]

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [sorted(x) or ["none"] for x in text_patterns(part.column("text"), insults)]
                yield pa.RecordBatch.from_pydict({"patterns": pa.array(found, pa.list_(pa.string())), "toxic": part.column("toxic")})

    rates = {r[0]: (r[1], r[2]) for r in known.mapInArrow(matched, "patterns array<string>, toxic int").select(F.explode("patterns").alias("p"), "toxic")
             .groupBy("p").agg(F.sum("toxic"), F.count("*")).collect()}
    weight = lambda p, prior: (rates.get(p, (0, 0))[0] + 4 * prior) / (rates.get(p, (0, 0))[1] + 4)
    return Grammar(insults, {p: weight(p, prior) for p, prior in PRIOR.items()}, weight("none", 0.05))


def text_scores(texts: pa.Array, grammar: Grammar) -> np.ndarray:
    """The weight of each text's strongest pattern, or the base rate without one."""
    return np.array([max((grammar.weights[p] for p in x), default=grammar.base) for x in text_patterns(texts, grammar.insults)], float)


def toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text. Null and empty texts match
    nothing and get the base rate. Each row is scored on its own text alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(text_scores(part.column("text"), grammar))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(text_scores(part.column("text"), grammar) < threshold))
    return docs.mapInArrow(run, docs.schema)
