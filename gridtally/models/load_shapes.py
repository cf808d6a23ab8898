"""Cluster meters and find their nearest neighbours by daily load profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from gridtally.models.features import HOURS_PER_DAY, compute_load_profiles
from gridtally.operators.neighbours import nearest_neighbours
from gridtally.plans.readings import get_current_values
from gridtally.scratch import broadcast_if_small, materialize, new_scratch_path
from gridtally.session import run_concurrently
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.tables import Table

Centres = Sequence[Sequence[float]]

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = (1, 2, 3, 4)


def fit_centres(profiles: DataFrame, num_segments: int) -> Centres:
    """Fit k-means cluster centres. No cluster is empty, given enough distinct profiles."""
    if profiles.isEmpty():
        return [[1.0] * HOURS_PER_DAY]
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    fit_fns = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=100).fit, vectors)
        for seed in _SEEDS
    ]
    models = run_concurrently(profiles.sparkSession, *fit_fns)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = [centre.tolist() for centre in best_model.clusterCenters()]

    while True:
        farthest_per_segment = (
            profiles.select("profile", _nearest_centre(centres))
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "profile")))
            .collect()
        )
        distance, profile = max(member for _, member in farthest_per_segment)
        if len(farthest_per_segment) >= num_segments or distance == 0:
            return centres
        centres = [centres[segment] for segment, _ in sorted(farthest_per_segment)] + [
            profile
        ]


def segment_meters(
    profiles: DataFrame, means_table: Table, num_segments: int = 4
) -> DataFrame:
    """Return each meter's `segment` and `distance` to the segment mean, and save the means."""
    profiles = materialize(profiles)
    assigned = profiles.withColumn(
        "segment", _nearest_centre(fit_centres(profiles, num_segments))["segment"]
    )
    mean = array(*[avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)])
    means_table.overwrite(
        assigned.groupBy("segment").agg(
            count("*").alias("meters"), mean.alias("mean_profile")
        )
    )
    return assigned.join(broadcast_if_small(means_table.read()), "segment").select(
        "meter_id", "segment", _distance_to(col("mean_profile")).alias("distance")
    )


def find_peers(profiles: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each meter's `num_peers` approximate nearest neighbours by load profile."""
    points = profiles.select(
        col("meter_id").alias("id"), col("profile").alias("vector")
    )
    return nearest_neighbours(points, num_peers).select(
        col("id").alias("meter_id"),
        "rank_no",
        col("neighbour").alias("peer_id"),
        "distance",
    )


def _distance_to(other: Column) -> Column:
    squared_diffs = zip_with("profile", other, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centre(centres: Centres) -> Column:
    def to_candidate(centre: Column, segment: Column) -> Column:
        return struct(_distance_to(centre).alias("distance"), segment.alias("segment"))

    return array_min(transform(lit([list(c) for c in centres]), to_candidate)).alias(
        "nearest"
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster meters into four segments and write the segments' mean profiles to `out_dir`."""
    profiles = compute_load_profiles(
        get_current_values(Inputs(spark, data_dir).deliveries())
    )
    means_table = Table(
        spark, out_dir or new_scratch_path(spark, "segments"), Layout(file_bytes=None)
    )
    return segment_meters(profiles, means_table)


def similar_load_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five peers with the most similar daily load shape."""
    return find_peers(
        compute_load_profiles(get_current_values(Inputs(spark, data_dir).deliveries()))
    )
