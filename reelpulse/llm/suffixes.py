"""Depth-limited suffix sorting of a byte string, and minimizer hashing to bucket equal windows together."""

import numpy as np

from reelpulse.llm.arrays import run_start_mask

_WORD_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def group_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``suffixes`` whose first ``depth`` bytes are duplicated within their group, and new group IDs.

    Uses a most-significant-digit radix sort limited to ``depth`` bytes. Each pass sorts every group by the next
    digit (as many bytes as fit in a 64-bit key with the group ID) and drops singleton groups. The sort is
    stable, so equal windows keep their input order. Group IDs are less than ``len(suffixes)``.
    """
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    lookahead = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    offset, group_ids = 0, group_ids.astype(np.uint64)
    while offset < depth and len(suffixes):
        digit_bytes = min((64 - len(suffixes).bit_length()) // 8, depth - offset)
        keys = (
            group_ids << 8 * digit_bytes
            | lookahead[offset:][suffixes] >> 64 - 8 * digit_bytes
        )
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys, kind="stable")
            keys, suffixes = keys[order], suffixes[order]
        is_group_start = run_start_mask(keys)
        is_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[is_duplicate]
        group_ids = np.cumsum(is_group_start[is_duplicate], dtype=np.uint64)
        offset += digit_bytes
    return suffixes, group_ids


def minimizers(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the minimum hash of the ``anchor``-byte substrings in each sliding ``window`` of ``data``.

    A minimizer depends only on the window's content, and adjacent windows usually share one.
    """
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(anchor):
        mixed = (hashes[:-shift] + shift) * _GOLDEN_RATIO
        mixed ^= mixed >> 29
        mixed += hashes[shift:]
        hashes = mixed
    for shift in _doubling_shifts(window - anchor + 1):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes


def _doubling_shifts(length: int) -> list[int]:
    """Return the prefix-doubling shifts that grow a span from 1 to ``length``."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]
