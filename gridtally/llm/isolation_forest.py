"""Isolation forest anomaly detection: points isolated by few random splits are anomalous.

See Liu, Ting and Zhou, "Isolation Forest" (2008).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row; node i has children 2i and 2i + 1."""

    features: np.ndarray
    cuts: np.ndarray
    """Split thresholds; larger feature values go right. Infinite at and below a leaf."""
    path_lengths: np.ndarray
    """For each last-level node, the depth of its leaf plus the expected remaining depth."""
    sample_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = trees, 2**max_depth
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                leftmost = (node << (max_depth - depth)) - 2**max_depth
                forest.path_lengths[tree, leftmost] = depth + expected_depth(
                    len(samples)
                )
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            values = samples[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            build_subtree(tree, 2 * node, samples[values <= threshold])
            build_subtree(tree, 2 * node + 1, samples[values > threshold])

        for tree in range(trees):
            build_subtree(tree, 1, points[rng.permutation(len(points))[:sample_size]])
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1; inliers score 0.5 or less.

        Every point scores 0.5 if the forest was fitted on fewer than two samples.
        """
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        num_trees, num_leaves = self.cuts.shape
        tree = np.arange(num_trees)
        point = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                points[point, self.features[tree, nodes]] > self.cuts[tree, nodes]
            )
        mean_path_length = self.path_lengths[tree, nodes - num_leaves].mean(axis=1)
        return 2 ** (-mean_path_length / expected_depth(self.sample_size))


def expected_depth(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_points` points."""
    return 2 * sum(1 / count for count in range(2, num_points + 1))
