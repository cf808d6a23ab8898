"""DartMinHash signatures of weighted sets.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). For each element, hashing
generates points ("darts") with unit density on a weight-rank plane. A dart hits a set if it lies
below the element's weight. Each dart maps to one signature coordinate, which keeps the lowest-rank
dart. The probability that two sets match in a coordinate equals their weighted Jaccard similarity.
The running time is O(elements + length * log(length)) rather than O(elements * length).
"""

import numpy as np

from gridtally.llm.arrays import splitmix64, ragged_indices
from gridtally.llm.words import Bags

# Lookup table mapping 16 random bits to a Poisson(1) sample.
_POISSON_TABLE = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def dart_signatures(bags: Bags, num_bags: int, length: int, seed: int) -> np.ndarray:
    """Compute a signature of `length` darts per bag. Empty bags get an all-zero signature.

    Weights may be any positive numbers, but weights far below 1 are inefficient.
    """
    # Split each element's weight axis into the regions [0, 1), [1, 3), [3, 7) and so on.
    entries, levels = ragged_indices(
        np.ceil(np.log2(bags.weights + 1)).astype(np.int64)
    )
    keys = splitmix64(splitmix64(bags.elements, seed)[entries], levels)
    bag_idx = bags.owners[entries]
    widths = (1 << levels).astype(np.float64)
    coverage = (bags.weights[entries] - (widths - 1)) / widths

    signatures = np.zeros(num_bags * length, np.uint64)
    min_ranks = np.full(num_bags * length, np.inf)
    total_weights = np.bincount(bags.owners, bags.weights, num_bags)
    expected_hits = length * (np.log(length) + 2)
    while len(keys):
        rank_limits = expected_hits / total_weights[bag_idx]
        regions, hits, hit_ranks = _throw_darts(keys, widths, coverage, rank_limits)
        slots = bag_idx[regions] * length + (hits % np.uint64(length)).astype(np.int64)
        np.minimum.at(min_ranks, slots, hit_ranks)
        min_rank_idx = np.flatnonzero(hit_ranks == min_ranks[slots])
        signatures[slots[min_rank_idx]] = hits[min_rank_idx]

        needs_retry = np.isinf(min_ranks).reshape(num_bags, length).any(axis=1)[bag_idx]
        keys = keys[needs_retry]
        bag_idx = bag_idx[needs_retry]
        widths = widths[needs_retry]
        coverage = coverage[needs_retry]
        expected_hits *= 1.5
    return signatures.reshape(num_bags, length)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one hash per LSH band. A sum is sufficient because no dart can be in two bands."""
    return signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    ).sum(axis=2)


def _throw_darts(
    keys: np.ndarray, widths: np.ndarray, coverage: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the region, hash and rank of each dart within the covered weight and rank limit.

    Each region is split along the rank axis into unit-area cells, each with its own hashed darts.
    """
    regions, rank_levels = ragged_indices(
        np.ceil(rank_limits * widths).astype(np.int64)
    )
    cell_keys = splitmix64(keys[regions], rank_levels)
    cells, dart_idx = ragged_indices(_POISSON_TABLE[cell_keys.astype(np.uint16)])
    darts = splitmix64(cell_keys[cells], dart_idx)
    regions = regions[cells]

    weight_offsets, rank_offsets = (
        (splitmix64(darts).view(np.uint32) * 2.0**-32).reshape(-1, 2).T
    )
    ranks = (rank_levels[cells] + rank_offsets) / widths[regions]
    hits = np.flatnonzero(
        (weight_offsets < coverage[regions]) & (ranks < rank_limits[regions])
    )
    return regions[hits], darts[hits], ranks[hits]
