"""Executor-side helpers for processing text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 4 << 20
MEMO_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 128


class BoundedCache(dict):
    """Memoize ``compute(text)`` as ``cache[text]``, storing up to about ``MEMO_BYTES``.

    Entries are never evicted: frequent words appear early, so the first ones are the most useful.
    """

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute
        self._room = MEMO_BYTES

    def __missing__(self, text: str) -> object:
        value = self._compute(text)
        if self._room > 0:
            self._room -= _CACHE_ENTRY_BYTES + 2 * len(text)
            self[text] = value
        return value


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``PORTION_BYTES`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // PORTION_BYTES
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= min_bytes:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered = []
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    return DictionaryEncodedWords(
        encoded.dictionary, np.delete(codes, empty_indices), offsets
    )


def splitmix64_finalize(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    numbers = (numbers ^ numbers >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> 27) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> 31


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive ``offsets``."""
    buffers = [(offsets * values.itemsize).astype(np.int32), values]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array with one row each."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def from_list_array(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row."""
    ends = np.cumsum(pc.list_value_length(column).to_numpy())
    return np.split(pc.list_flatten(column).to_numpy(), ends[:-1]) if len(ends) else []
