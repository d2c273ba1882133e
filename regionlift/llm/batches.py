"""Helpers for applying Python functions to a column in size-limited Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from regionlift.task_sizes import cap_byte_setting

BatchFunction = Callable[[pa.Array], Iterable[pa.Array]]

SLICE_BYTES = 1 << 20
# Larger batches have a lower proportion of distinct words.
WORD_BATCH_BYTES = 32 << 20
ARROW_BATCH_BYTES = 8 << 20
_ROWS_PER_CHUNK = 256


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since both the JVM and Python hold off-heap copies of each batch."""
    cap_byte_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap a grouped map function to call `release_memory` after each group."""

    def apply(table: pa.Table) -> pa.Table:
        result = func(table)
        release_memory()
        return result

    return apply


def iter_slices(batch: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of about `target_bytes` bytes, without splitting any value."""
    end_offsets = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1),
        len(batch),
    ]
    return (batch[start:end] for start, end in pairwise(boundaries))


def map_batches(
    values: Column | str, func_factory: Callable[[], BatchFunction], return_type: str
) -> Column:
    """Apply a function to each Arrow batch of a column. Each task calls `func_factory` once to create it.

    The function may yield a batch's results in multiple chunks to avoid holding them all in memory.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Keep no reference to the function or the last batch, so their memory is released too.
        yield from chain.from_iterable(map(func_factory(), batches))
        release_memory()

    return apply(values)


def map_each_value(
    values: Column | str,
    func_factory: Callable[[], Callable[[Any], Any]],
    return_type: str,
) -> Column:
    """Like `map_batches`, but apply the function to each string or binary value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_batch_func() -> BatchFunction:
        func = func_factory()
        return lambda batch: (
            pa.array(list(map(func, chunk.to_pylist())), arrow_type)
            for chunk in iter_slices(batch)
        )

    return map_batches(values, make_batch_func, return_type)


def encode_distinct_words(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Encode each row's words as one binary value, yielding rows in chunks. Each distinct word is encoded once."""
    dict_array = words.values.dictionary_encode()
    codes = pa.concat_arrays(
        [encode(chunk) for chunk in iter_slices(dict_array.dictionary)]
    )
    words = pa.ListArray.from_arrays(words.offsets, dict_array.indices)
    for start in range(0, len(words), _ROWS_PER_CHUNK):
        rows = pa.concat_arrays([words[start : start + _ROWS_PER_CHUNK]])
        yield pc.binary_join(
            pa.ListArray.from_arrays(rows.offsets, codes.take(rows.values)), b""
        )


class PairCache:
    """Applies a function of two small integers element-wise to arrays, using a fixed-size cache."""

    def __init__(self, func: Callable[[int, int], int], slots: int = 1_048_573):
        self._function = func
        self._keys = np.full(slots, -1)
        self._results = np.zeros(slots, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = keys % len(self._keys)
        results = self._results[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]] = keys[misses]
            inserted = misses[self._keys[slots[misses]] == keys[misses]]
            self._results[slots[inserted]] = results[inserted]
        return results
