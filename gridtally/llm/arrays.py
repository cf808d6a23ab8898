"""Utilities for hashing and for ragged arrays stored as flat NumPy arrays."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(keys: np.ndarray, counter: np.ndarray | int = 1) -> np.ndarray:
    """Return the 64-bit value at position `counter` of the SplitMix64 stream seeded by each key."""
    state = keys.astype(np.uint64)
    state += np.atleast_1d(counter).astype(np.uint64, copy=False) * _SPLITMIX_INCREMENT
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        state ^= state >> np.uint64(shift)
        state *= multiplier
    state ^= state >> np.uint64(31)
    return state


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. Results are indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _SPLITMIX_INCREMENT
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's row index, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = row_indices(lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most `budget`; an oversized item gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop
