"""Vectorised work on batches of texts inside tasks.

Lists of unequal length are held as one flat array and ``offsets``: list ``i`` reaches from
``offsets[i]`` to just before ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take some twenty times the bytes of their texts, so tasks work in slices.
SLICE_BYTES = 1 << 20

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def map_texts(
    rows: DataFrame,
    columns_of: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn slices of rows with a ``text`` into the columns that ``ddl`` declares."""
    schema = arrow_schema(ddl)

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(pc.binary_length(batch["text"]), slice_bytes):
                yield pa.record_batch(list(columns_of(batch[part])), schema=schema)

    return rows.mapInArrow(in_slices, ddl)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows whose sizes add up to less than the limit, not counting their last row."""
    begins = counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    borders = [*np.flatnonzero(run_starts(begins)).tolist(), len(sizes)]
    return map(slice, borders, borders[1:])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, in one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def count_per_list(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many elements of each list are flagged."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat numbers of Arrow lists, and their offsets."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """UTF-8 bytes cut at the offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def from_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, and their offsets."""
    texts = texts.cast(pa.binary())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    used = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return used, offsets.astype(np.int64) - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The runs of characters between ASCII white space, and the offsets of each text's words."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(is_word), counts_to_offsets(is_word)[pieces.offsets.to_numpy()]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``n`` consecutive elements of one list start, and the offsets of each list's starts."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts_to_offsets(counts)


class PhraseHasher:
    """64-bit hashes of any runs of words, each in constant time, from polynomial prefix sums."""

    def __init__(self, words: pa.Array):
        coded = words.cast(pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        powers = np.full(len(words), _HASH_MULTIPLIER, np.uint64).cumprod()
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes[coded.indices.to_numpy()] * powers, out=self._sums[1:])
        self._inverse_powers = np.full(
            len(words), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        hashes = (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
        hashes ^= hashes >> 32
        return hashes.view(np.int64)
