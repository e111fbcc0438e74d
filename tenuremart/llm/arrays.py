"""Conversions between Arrow batches and flat NumPy arrays, processed in bounded-size slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in blocks of roughly this many bytes to keep temporary arrays small.
BLOCK_BYTES = 1 << 20


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Nulls are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values, offsets = flatten_lists(lists)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of (range index, value)."""
    sizes = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_texts(texts: pa.Array) -> list[slice]:
    """Return slices of about `BLOCK_BYTES`, including a fixed overhead for each text's results."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 256, BLOCK_BYTES
    )


def map_text_blocks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func`, which returns one result per text, to each block from `slice_texts`."""
    return pa.concat_arrays(
        [func(texts[block]) for block in slice_texts(texts) or [slice(0)]]
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying `slice_texts` to its `text` column."""
    for batch in batches:
        for block in slice_texts(batch["text"]):
            yield batch[block]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer `keys` on group boundaries, with each row's group ID."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_ids = (
            np.cumsum(run_start_mask(*[batch[key].to_numpy() for key in keys])) - 1
        )
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield batch[:last_group_start], group_ids[:last_group_start]
        pending = [batch[last_group_start:]]
    for batch in pending:
        yield batch, np.zeros(len(batch), np.int64)


def partial_sum_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str, max_rows: int = 400_000
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by `keys` within a task, buffering at most about `max_rows` rows."""

    def sum_by_key(input_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(input_batches)
        sums = [(name, "sum") for name in table.column_names if name not in keys]
        sums = table.group_by(keys, use_threads=False).aggregate(sums)
        names = [name if name in keys else f"{name}_sum" for name in table.column_names]
        return sums.select(names).rename_columns(table.column_names).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(map(len, buffer)) > max_rows
            and sum(map(len, buffer := sum_by_key(buffer))) > max_rows // 2
        ):
            yield from buffer
            buffer = []
    if buffer:
        yield from sum_by_key(buffer)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash of the `ngram_size` 64-bit hashes starting at each position."""
    result = hashes.copy()
    for shift in range(1, ngram_size):
        result[:-shift] *= np.uint64(0x9E3779B97F4A7C15)
        result[:-shift] += hashes[shift:]
    return result


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
