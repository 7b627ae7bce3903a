"""Ragged array helpers for use within a task: a flat NumPy array of values plus row offsets (``bounds``).

Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Arrow uses the same layout for strings and lists, so whole batches
can be converted between NumPy and Arrow without creating a Python object per row.
"""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def positions_to_rows(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def count_true_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` values that fits within a row."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry and every entry that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal entries."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by windows of ``width`` beginning at ``starts``."""
    mask = np.zeros(size, bool)
    mask[starts] = True
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        mask[step:] |= mask[:-step]
        covered_width += step
    return mask


def true_spans(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each row."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def packed(
    values: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack the raw bytes of each row into a single Arrow value."""
    values = np.ascontiguousarray(values)
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(bounds * bytes_per_value).cast(pa.int32())
    return pa.Array.from_buffers(
        kind,
        len(bounds) - 1,
        [None, offsets.buffers()[1], pa.py_buffer(values.ravel())],
    )


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column into values and bounds, inverting ``packed``. String columns yield their UTF-8 bytes."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def packed_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the rows of a count matrix as big-endian varints: 7 bits per byte, with the high bit as continuation."""
    values = counts.ravel()
    multibyte_indices = np.flatnonzero(values > 0x7F)
    n_extra_bytes = np.searchsorted(
        1 << np.arange(7, 63, 7), values[multibyte_indices], side="right"
    )
    value_indices = np.repeat(multibyte_indices, n_extra_bytes)
    high_digits = values[value_indices] >> 7 * -concat_ranges(
        -n_extra_bytes, n_extra_bytes
    )
    data = np.insert(
        values.astype(np.uint8) & 0x7F,
        value_indices,
        high_digits.astype(np.uint8) | 0x80,
    )
    bounds = bounds * counts.shape[1]
    return packed(data, bounds + np.searchsorted(value_indices, bounds))


def unpack_counts(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode a count matrix encoded by ``packed_counts``."""
    data, _ = unpack_ragged(column, np.uint8)
    has_continuation = data > 0x7F
    values = data[~has_continuation].astype(np.int64)
    positions = np.flatnonzero(has_continuation)
    value_indices = positions - np.arange(len(positions))
    n_trailing_bytes = np.searchsorted(
        value_indices, value_indices, side="right"
    ) - np.arange(len(positions))
    np.add.at(
        values,
        value_indices,
        (data[positions] & 0x7F).astype(np.int64) << 7 * n_trailing_bytes,
    )
    return values.reshape(-1, width)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert each row to an Arrow list."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), values)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list of (start, end) per row, relative to the start of the row."""
    row_starts = bounds[positions_to_rows(starts, bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, bounds))
