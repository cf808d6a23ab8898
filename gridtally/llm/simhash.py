"""SimHash fingerprints of sliding windows, with exact Hamming radius search.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterator

import numpy as np

from gridtally.llm.arrays import lengths_to_offsets, slice_by_budget, ragged_indices

_BLOCKS = 4
_BLOCK_VALUES = 2**16
_COMPARISON_BATCH_SIZE = 2**18


class WindowFingerprints:
    """Prefix sums of word hash bits, used to compute any window's SimHash with one subtraction.

    Counters use the smallest dtype that fits `max_width` and are packed into 64-bit integers.
    They may overflow into each other, but the difference over a single window is still correct.
    """

    def __init__(self, word_hashes: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(word_hashes.view(np.uint8)).astype(
            self._counter, copy=False
        )
        packed = bits.view(np.uint64).reshape(
            len(word_hashes), 8 * self._counter.itemsize
        )
        self._running = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._running[1:])

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's SimHash, the bitwise majority vote of its word hashes."""
        bit_counts = self._running.take(starts + width, axis=0)
        bit_counts -= self._running.take(starts, axis=0)
        return np.packbits(bit_counts.ravel().view(self._counter) > width // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hash table that finds all fingerprints within `radius` bits of a query.

    Matching fingerprints differ by at most radius // 4 bits in at least one of their four blocks.
    Each fingerprint is indexed under every value within that distance of its blocks, so a query
    needs only four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        sizes = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        self._filled = sizes > 0
        self._offsets = lengths_to_offsets(sizes).astype(np.int32)

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and entry indices. Pairs are not deduplicated."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._filled[keys])
        starts = self._offsets[keys[hits]]
        sizes = self._offsets[keys[hits] + 1] - starts
        for batch in slice_by_budget(sizes, _COMPARISON_BATCH_SIZE):
            rows, offsets = ragged_indices(sizes[batch])
            query_idx = hits[batch][rows] // _BLOCKS
            entry_idx = self._entries[starts[batch][rows] + offsets]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            if is_match.any():
                yield query_idx[is_match], entry_idx[is_match]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    keys = fingerprints.view(np.uint16).astype(np.intp)
    for block in range(1, _BLOCKS):
        keys[block::_BLOCKS] += block * _BLOCK_VALUES
    return keys
