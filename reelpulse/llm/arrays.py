"""Helpers for storing variable-length rows as flat NumPy arrays and converting them to and from Arrow columns."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of the ``columns`` differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all ``columns`` are constant."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash with full avalanche, to unsigned 64-bit ``values``."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31


def to_python_values(column: pa.Array) -> np.ndarray:
    """Convert a string or binary column to an array of Python objects. Nulls become empty values."""
    return column.fill_null("").to_numpy(zero_copy_only=False)


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary column. Nulls become empty values."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a data buffer and row offsets. This is the inverse of ``raw_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
