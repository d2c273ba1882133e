"""A fixed-size character n-gram language model, fitted on a full corpus.

Characters are mapped to 32 symbols: a word boundary, the letters a to z, and five buckets for all other
letters. Each symbol is predicted from the previous three, so the model is a table of 32^4 entries.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.llm.batches import iter_slices
from regionlift.llm.expressions import null_to_empty

ORDER = 4
SYMBOLS = 32
BOUNDARY = 0
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)
_NUM_LATIN_LETTERS = 26


def fold(text: str) -> str:
    """Normalise full-width, circled and other variant letters with NFKC, then lowercase the text."""
    return unicodedata.normalize("NFKC", text).lower()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> np.ndarray:
    """Return all Unicode characters, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to model symbol."""
    letters = np.flatnonzero(np.char.isalpha(all_characters()))
    table = np.full(sys.maxunicode + 1, BOUNDARY, np.uint8)
    table[letters] = (
        1 + _NUM_LATIN_LETTERS + letters % (SYMBOLS - 1 - _NUM_LATIN_LETTERS)
    )
    table[ord("a") : ord("z") + 1] = 1 + np.arange(_NUM_LATIN_LETTERS)
    return table


def get_ngram_indexes(window: list[np.ndarray]) -> np.ndarray:
    """Return the n-gram table indexes for a window of symbols, oldest first. A word boundary resets the context."""
    context = np.zeros(len(window[0]), np.int32)
    for symbols in window[:-1]:
        context = (context * SYMBOLS + symbols) * (symbols != BOUNDARY)
    return context * SYMBOLS + window[-1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table()
    counts = np.zeros(NUM_CONTEXTS * SYMBOLS, np.int64)
    for batch in batches:
        for texts in iter_slices(batch.column(0)):
            symbols = symbol_table.take(
                to_code_points(
                    " " * ORDER + " ".join(map(fold, texts.to_pylist())) + " "
                )
            )
            window = [
                symbols[offset : len(symbols) - ORDER + 1 + offset]
                for offset in range(ORDER)
            ]
            counts += np.bincount(get_ngram_indexes(window), minlength=len(counts))
    # Skip index 0: consecutive word boundaries do not count as an n-gram.
    observed_ngrams = 1 + np.flatnonzero(counts[1:])
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def fit_character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Return the n-gram log-probability table with Witten-Bell smoothing. An empty corpus gives a uniform model.

    Each task pre-aggregates its counts into one table, whose size bounds the data shuffled and collected.
    """
    partial_counts = docs.select(null_to_empty(text).alias("text")).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(NUM_CONTEXTS * SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    counts = counts.reshape((SYMBOLS,) * ORDER)
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for num_summed_axes in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_summed_axes)))
        num_continuations = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_continuations * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    return np.log(probs).astype(np.float32).ravel()
