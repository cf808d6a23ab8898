"""Approximate nearest neighbours by Euclidean distance, using an inverted file (IVF) index.

About sqrt(n) points are sampled as centroids. Each point is assigned to its nearest centroid's
cell, and each query probes only its few nearest cells. The probe count is tuned on the input: an
exact search finds the true neighbours of a sample of test points, and enough cells are probed to
reach the target recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from gridtally.operators.rollups import top_per_group
from gridtally.operators.sampling import sample_exactly
from gridtally.scratch import materialize
from gridtally.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Centroids and test points are sent to every task, so their counts are capped.
_MAX_CENTRES = 16_384
_TEST_POINTS = 256
# A task compares about this many queries with this many candidates; larger cells are sharded.
_SHARD_POINTS = 20_000
# Number of distance matrix rows held in memory at once.
_MATRIX_ROWS = 256
# Points that are equal when rounded to this many decimals are treated as duplicates.
_DEDUP_DECIMALS = 6

_MATCH_SCHEMA = "id bigint, neighbour bigint, distance double"


def nearest_neighbours(
    points: DataFrame, k: int, recall: float = 0.98, shard_points: int = _SHARD_POINTS
) -> DataFrame:
    """Find `k` approximate neighbours per (`id`, `vector`) row, or all others if there are fewer.

    Returns `id`, `neighbour`, their exact `distance`, and `rank_no` by distance, then neighbour.
    `recall` is the target fraction of results that are true nearest neighbours.
    """
    points = materialize(points.select("id", "vector"))
    # Ties are broken by lowest id, so only the first k + 1 duplicates of a vector can be neighbours.
    rounded = points.withColumn(
        "key", transform("vector", lambda x: F.round(x, _DEDUP_DECIMALS))
    )
    candidates = materialize(
        top_per_group(rounded, ["key"], ["id"], k + 1, "copy").drop("key")
    )
    distinct_points = candidates.where(col("copy") == 1)

    distinct_count = distinct_points.count()
    if not distinct_count:
        return points.sparkSession.createDataFrame([], f"{_MATCH_SCHEMA}, rank_no int")
    cell_count = min(math.isqrt(distinct_count), _MAX_CENTRES)
    sampled_points = sample_exactly(
        distinct_points, cell_count, ["id"], seed=1, row_estimate=distinct_count
    )
    centroids = _to_matrix(sampled_points.toPandas())
    # No cell is empty, so k + 1 cells always contain enough neighbours.
    min_probes = min(k + 1, len(centroids))
    probe_count = max(
        _probes_for_recall(points, candidates, centroids, k, recall), min_probes
    )

    def assign_cells(df: DataFrame, cells_per_point: int) -> DataFrame:
        assigned = materialize(
            df.select("id", "vector", _nearest_cells(centroids, cells_per_point))
        )
        return assigned.withColumn("cell", explode("cells")).drop("cells")

    matches = _search_cells(
        assign_cells(points, probe_count), assign_cells(candidates, 1), k, shard_points
    )
    return _top_k_matches(matches, k)


def _probes_for_recall(
    points: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return how many of the nearest cells must be probed to reach `recall` on the test points."""
    test_points = sample_exactly(points, _TEST_POINTS, ["id"], seed=2).toPandas()

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_brute_force_knn(test_points, batch, k) for batch in batches)

    exact_matches = _top_k_matches(
        candidates.mapInPandas(search_batches, _MATCH_SCHEMA), k
    )
    vectors = candidates.select(col("id").alias("neighbour"), "vector")
    ground_truth = vectors.join(exact_matches, "neighbour").toPandas()
    if ground_truth.empty:
        return 1
    centroid_distances = _squared_distances(
        _to_matrix(test_points.set_index("id").loc[ground_truth["id"]]), centroids
    )
    neighbour_cells = _squared_distances(_to_matrix(ground_truth), centroids).argmin(
        axis=1
    )
    probes_needed = (
        centroid_distances
        <= np.take_along_axis(centroid_distances, neighbour_cells[:, None], axis=1)
    ).sum(axis=1)
    return int(np.quantile(probes_needed, recall, method="higher"))


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, shard_points: int
) -> DataFrame:
    """Find each query's nearest candidates per probed cell, tiling large cells across tasks."""

    def count_shards(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / shard_points).alias(output_col))

    # Small enough to broadcast: one row per centroid.
    shard_counts = broadcast(
        count_shards(queries, "row").join(count_shards(candidates, "col"), "cell")
    )

    def group_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        return (
            df.join(shard_counts, "cell")
            .withColumn(hashed_axis, pmod(xxhash64("id"), hashed_axis) + 1)
            .withColumn(replicated_axis, explode(sequence(lit(1), replicated_axis)))
            .groupBy("cell", "row", "col")
        )

    tiles = group_by_tile(queries, "row", "col").cogroup(
        group_by_tile(candidates, "col", "row")
    )
    return tiles.applyInPandas(
        lambda left, right: _brute_force_knn(left, right, k), _MATCH_SCHEMA
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["id"], ["distance", "neighbour"], k, "rank_no")


def _nearest_cells(centroids: np.ndarray, cells_per_point: int) -> Column:
    @pandas_udf("array<int>")
    def find_nearest_cells(vectors: pd.Series) -> pd.Series:
        cell_ids = []
        for start in range(0, len(vectors), _MATRIX_ROWS):
            chunk = np.stack(vectors.iloc[start : start + _MATRIX_ROWS].to_numpy())
            centroid_indices = _squared_distances(chunk, centroids).argpartition(
                cells_per_point - 1, axis=1
            )
            cell_ids.extend(centroid_indices[:, :cells_per_point].tolist())
        return pd.Series(cell_ids)

    return find_nearest_cells("vector").alias("cells")


def _brute_force_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find up to `k + 1` nearest candidates for each query, then drop self-matches."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"id": [], "neighbour": [], "distance": []})
    candidate_vectors = _to_matrix(candidates)
    match_count = min(k + 1, len(candidates))
    results = []
    for start in range(0, len(queries), _MATRIX_ROWS):
        chunk = queries.iloc[start : start + _MATRIX_ROWS]
        query_vectors = _to_matrix(chunk)
        nearest_indices = _squared_distances(
            query_vectors, candidate_vectors
        ).argpartition(match_count - 1, axis=1)[:, :match_count]
        matches = {
            "id": np.repeat(chunk["id"].to_numpy(), match_count),
            "neighbour": candidates["id"].to_numpy()[nearest_indices].ravel(),
            "distance": np.linalg.norm(
                candidate_vectors[nearest_indices] - query_vectors[:, None], axis=2
            ).ravel(),
        }
        results.append(pd.DataFrame(matches))
    results = pd.concat(results)
    return results[results["id"] != results["neighbour"]]


def _to_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["vector"].to_numpy())


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
