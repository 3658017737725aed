"""Executor-side text utilities: size-bounded Arrow batches and word hashes as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = ord(" ")
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# An odd multiplier for polynomial hashes modulo 2**64: the fractional part of the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)],
    np.uint8,
)


class RaggedArray(NamedTuple):
    """Values of several texts in one flat array. Those of text ``i`` start at ``bounds[i]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]


def apply_text_udf(
    text: Column | str,
    batch_fn: Callable[[pa.Array], Sequence],
    ddl: str,
    slice_mb: int = 2,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF and return a struct column with the schema ``ddl``.

    ``batch_fn`` receives whole texts, about ``slice_mb`` megabytes at a time, with nulls replaced
    by empty strings. It must return one array per field.

    An executor holds several off-heap copies of each Arrow batch, so this sets
    :data:`BATCH_BYTES_CONF_KEY` to :data:`BATCH_BYTES` unless the session already sets it. A text
    over that limit is still passed whole.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def apply(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in _iter_slices(texts, slice_mb << 20):
            columns = zip(
                batch_fn(to_non_null_large_strings(chunk)), fields, strict=True
            )
            arrays = [pa.array(values, field.type) for values, field in columns]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(results)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter.
    return F.arrow_udf(apply, schema).asNondeterministic()(text)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS, since a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_non_null_large_strings(texts: pa.Array) -> pa.Array:
    """Cast to ``large_string`` (64-bit offsets), as this module expects, and fill nulls with ""."""
    # Concatenating resets the offsets to 0. Otherwise Arrow's ascii_lower misreads a cast slice.
    return pa.concat_arrays([texts]).cast(pa.large_string()).fill_null("")


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the texts' UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def folded(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything but letters, marks and numbers with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, bounds = utf8_bytes(lowercased)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(_PUNCTUATION_TO_SPACE[data])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split the texts on ASCII whitespace and return a 64-bit hash of each token."""
    return hash_string_lists(pc.ascii_split_whitespace(texts))


def hash_string_lists(string_lists: pa.ListArray) -> RaggedArray:
    """Return a 64-bit hash of each non-empty string. Each distinct string is hashed only once."""
    strings = string_lists.flatten()
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    empty_indices = np.flatnonzero(pc.binary_length(strings).to_numpy() == 0)
    bounds = string_lists.offsets.to_numpy().astype(np.int64)
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return RaggedArray(hashes[codes], bounds - np.searchsorted(empty_indices, bounds))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``width`` word hashes."""
    n_windows = max(len(words) - width + 1, 0)
    hashes = words[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_BASE
        hashes += words[offset : offset + n_windows]
    return hashes


def window_hashes_per_text(words: RaggedArray, width: int) -> RaggedArray:
    """Return the :func:`window_hashes` of each text, excluding windows that cross text boundaries."""
    hashes = window_hashes(words.values, width)
    text_ids = words.owners()
    counts = np.maximum(words.sizes() - width + 1, 0)
    within_text = text_ids[: len(hashes)] == text_ids[width - 1 :]
    return RaggedArray(hashes[within_text], np.concatenate([[0], np.cumsum(counts)]))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    counts = stops - starts
    range_ids = np.repeat(np.arange(len(starts)), counts)
    return range_ids, np.arange(len(range_ids)) + (stops - np.cumsum(counts))[range_ids]


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, stop - start)
