"""Language of a text by unigram models that sum over all segmentations.

Each language has a probability for every piece of one public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass;
a text's is the product over its words. The pass runs over all distinct words of a
batch at once, position by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from receivables.llm.words import ALPHANUMERIC, slices, split_words

FIT_DOCS = 20_000
RESCALE = 8  # bytes after which probabilities are scaled, so that those of long words don't vanish
UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def piece_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a SentencePiece model; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece, with a blank for a word's start; empty for control pieces."""
    out = []
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        out.append(bytes([int(text[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                   else text.replace("▁", " ").encode())
    return out


def _hash(piece: bytes) -> int:
    out = 0
    for b in piece:
        out = (out * int(_BASE) + b + 1) % (1 << 64)
    return out


class LanguageModel(NamedTuple):
    """tables[n] has the sorted hashes of the pieces of n bytes and their probabilities by language."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]


def make_model(pieces: list[bytes], counts: dict[str, np.ndarray], pseudo_count: float = 0.5) -> LanguageModel:
    """The model for counts of each piece by language. Every single byte is a piece."""
    languages = sorted(counts)
    rows: dict[bytes, np.ndarray] = {bytes([b]): np.zeros(len(languages)) for b in range(256)}
    table = np.stack([counts[x] for x in languages], 1) if languages else np.zeros((len(pieces), 0))
    for i, piece in enumerate(pieces):
        if piece:
            rows[piece] = rows.get(piece, 0) + table[i]
    total = sum(rows.values()) + pseudo_count * len(rows)
    tables = [(np.zeros(0, np.uint64), np.zeros((0, len(languages))))]
    for n in range(1, max(map(len, rows)) + 1):
        own = sorted((_hash(p), p) for p in rows if len(p) == n)
        tables.append((np.array([h for h, _ in own], np.uint64),
                       np.array([(rows[p] + pseudo_count) / total for _, p in own]).reshape(len(own), len(languages))))
    return LanguageModel(languages, tables)


def word_log_probabilities(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations.

    Words of any length are read whole. Only as many positions are held as the longest
    piece has bytes."""
    words = words.cast(pa.large_binary())
    words = pa.concat_arrays([words]) if words.offset else words
    edges = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    order = np.argsort(-np.diff(edges), kind="stable")
    start, length = edges[:-1][order], np.diff(edges)[order] + 1  # with the blank before a word
    held = len(model.tables)
    powers = [np.uint64(pow(int(_BASE), n, 1 << 64)) for n in range(held)]
    prefix = np.zeros((held, len(start)), np.uint64)
    forward = np.zeros((held, len(start), len(model.languages)))
    forward[0] = 1
    scale, out = np.zeros(forward.shape[1:]), np.zeros(forward.shape[1:])
    for e in range(1, int(length.max(initial=0)) + 1):
        ended, alive = (int(np.searchsorted(-length, -e, side)) for side in ("left", "right"))  # the words of e bytes, the shortest left
        byte = data[start[:alive] + e - 2].astype(np.uint64) if e > 1 else np.uint64(32)
        prefix[e % held, :alive] = prefix[(e - 1) % held, :alive] * _BASE + byte + np.uint64(1)
        now = np.zeros((alive, len(model.languages)))
        for n in range(1, min(e, held - 1) + 1):
            keys, p = model.tables[n]
            if not len(keys):
                continue
            piece = prefix[e % held, :alive] - prefix[(e - n) % held, :alive] * powers[n]
            at = np.minimum(np.searchsorted(keys, piece), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == piece)
            now[hit] += forward[(e - n) % held, hit] * p[at[hit]]
        forward[e % held, :alive] = now
        out[order[ended:alive]] = np.log(now[ended:]) + scale[ended:alive]
        if e % RESCALE == 0:
            scale[:alive] += np.log(now)
            forward[:, :alive] /= now
    return out


def _count_pieces(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=path)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALPHANUMERIC)
                names = part.column("lang").dictionary_encode()
                lang = np.repeat(names.indices.to_numpy(), np.diff(words.offsets))
                ids = model.encode(words.vocabulary.to_pylist())
                flat = np.fromiter((i for x in ids for i in x), np.int64)
                each = np.fromiter(map(len, ids), np.int64, len(ids))
                for k, name in enumerate(names.dictionary.to_pylist()):
                    weight = np.repeat(np.bincount(words.codes[lang == k], minlength=len(ids)), each)
                    counts = np.bincount(flat, weight, model.get_piece_size()).astype(np.int64)
                    used = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()), "piece": pa.array(used, pa.int64()),
                                                      "n": pa.array(counts[used], pa.int64())})
    return run


def fit_languages(docs: DataFrame, pieces: str, fit_docs: int = FIT_DOCS) -> LanguageModel:
    """Fits the model on documents (text, lang), about `fit_docs` of them, chosen by the hash
    of text and, if there is one, doc_id, so that copies of a text are not all in or all out.
    Rows without lang or text are ignored."""
    place = F.xxhash64(*[c for c in docs.columns if c.lower() in ("doc_id", "text")])
    rows = docs.select(place.alias("place"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, fit_docs / max(1, rows.count()))
    found = (rows.where(F.pmod("place", F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")
             .mapInArrow(_count_pieces(pieces), "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    known = piece_bytes(SentencePieceProcessor(model_file=pieces))
    counts = {name: np.bincount(x.piece, x.n, len(known)) for name, x in found.groupby("lang")}
    return make_model(known, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred and score to doc_id: the likeliest language of each whole text and
    its probability among the model's languages, all equally likely beforehand.

    Null texts and those without a letter are `und` with score 0, as are all texts if
    the model has no language. Each row is judged on its own text alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                words = split_words(text, ALPHANUMERIC)
                known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
                best, score = np.full(part.num_rows, len(model.languages)), np.zeros(part.num_rows)
                if known.any():
                    each = word_log_probabilities(words.vocabulary, model)
                    full = np.diff(words.offsets) > 0
                    total = np.zeros((part.num_rows, len(model.languages)))
                    for k in range(len(model.languages)):
                        total[full, k] = np.add.reduceat(each[:, k][words.codes], words.offsets[:-1][full])
                    total = np.exp(total - total.max(1, keepdims=True))
                    best[known] = total.argmax(1)[known]
                    score[known] = (total.max(1) / total.sum(1))[known]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
