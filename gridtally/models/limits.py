"""Estimate each meter's normal level and range by sigma clipping until convergence.

An outlier lies more than a given number of population standard deviations from the mean of the
remaining values. The in-task and distributed implementations both use two-pass variance and scale
values by the largest remaining magnitude to avoid overflow.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, pandas_udf, sqrt

from gridtally.functions.values import is_finite
from gridtally.operators.percentiles import value_counts
from gridtally.operators.sets import union_all
from gridtally.operators.skew import split_large_groups
from gridtally.plans.readings import VALUE_TOLERANCE, get_current_values
from gridtally.scratch import broadcast_if_small, materialize
from gridtally.session import ship_module_with_tasks
from gridtally.sources.inputs import Inputs

ship_module_with_tasks(__name__)

_LIMITS_SCHEMA = {
    "rounds": "int",
    "kept": "bigint",
    "discarded": "bigint",
    "mean_value": "double",
    "low_limit": "double",
    "high_limit": "double",
}


def compute_clipped_limits(readings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute sigma-clipped limits and clipping statistics for each meter with a finite value.

    Meters that fit in one task need a single shuffle, regardless of the iteration count. Larger
    meters are reduced to value histograms first. Only histograms that are still too large fall
    back to running each iteration as a Spark job.
    """
    finite_df = readings.where(is_finite("reading_value"))
    small_groups, large_groups = split_large_groups(
        finite_df, ["meter_id"], ["reading_timestamp"]
    )
    limits = [_clip_within_tasks(small_groups, num_stddevs, "reading_value")]
    if large_groups is not None:
        histogram = value_counts(large_groups, ["meter_id"], "reading_value")
        small_groups, large_groups = split_large_groups(
            histogram, ["meter_id"], ["reading_value"]
        )
        limits.append(
            _clip_within_tasks(small_groups, num_stddevs, "reading_value", "count")
        )
    if large_groups is not None:
        limits.append(_clip_across_tasks(large_groups, num_stddevs))
    return union_all(limits)


def _sigma_clip(
    num_stddevs: float, values: np.ndarray, counts: np.ndarray | None = None
) -> tuple:
    """Sigma-clip one meter's values, weighted by `counts`, and return a `_LIMITS_SCHEMA` row."""
    counts = np.ones(len(values), dtype=np.int64) if counts is None else counts
    total = counts.sum()
    for iteration in itertools.count():
        num_kept = counts.sum()
        scale = max(np.abs(values).max(), 1.0)
        mean = (values / scale * counts).sum() / num_kept
        deviation = np.abs(values / scale - mean)
        stddev = np.sqrt((deviation**2 * counts).sum() / num_kept)
        is_outlier = deviation > num_stddevs * stddev + VALUE_TOLERANCE / scale
        if not is_outlier.any():
            return (
                iteration,
                num_kept,
                total - num_kept,
                mean * scale,
                values.min(),
                values.max(),
            )
        values = values[~is_outlier]
        counts = counts[~is_outlier]


def _clip_within_tasks(df: DataFrame, num_stddevs: float, *columns: str) -> DataFrame:
    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _LIMITS_SCHEMA.items()))
    def sigma_clip_udf(*arrays: pd.Series) -> pd.DataFrame:
        limits = [
            _sigma_clip(num_stddevs, *meter) for meter in zip(*arrays, strict=True)
        ]
        return pd.DataFrame(limits, columns=list(_LIMITS_SCHEMA))

    per_meter = df.groupBy("meter_id").agg(
        *[collect_list(name).alias(name) for name in columns]
    )
    return per_meter.withColumn("limits", sigma_clip_udf(*columns)).select(
        "meter_id", "limits.*"
    )


def _clip_across_tasks(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    value = col("reading_value")
    count = col("count")
    low = col("low_limit")
    high = col("high_limit")
    mean = col("mean")
    scale = greatest(F.abs(low), F.abs(high), lit(1.0))
    bounds = {
        "low_limit": F.min(value),
        "high_limit": F.max(value),
        "kept": F.sum(count),
    }

    def update_state(
        state: DataFrame, condition: Column = lit(True), **aggregates: Column
    ) -> DataFrame:
        """Recompute the given state columns from each meter's remaining values."""
        joined = histogram.join(broadcast_if_small(state), "meter_id")
        group_cols = [name for name in state.columns if name not in aggregates]
        grouped = joined.where(value.between(low, high) & condition).groupBy(
            *group_cols
        )
        return materialize(
            grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        )

    def with_moments(state: DataFrame) -> DataFrame:
        state = update_state(state, mean=F.sum(value / scale * count) / F.sum(count))
        sum_of_squares = F.sum((value / scale - mean) ** 2 * count)
        return update_state(state, spread=sqrt(sum_of_squares / F.sum(count)))

    def is_outlier(candidate: Column) -> Column:
        threshold = num_stddevs * col("spread") + VALUE_TOLERANCE / scale
        return F.abs(candidate / scale - mean) > threshold

    per_meter = histogram.groupBy("meter_id").agg(
        *[expr.alias(name) for name, expr in bounds.items()]
    )
    initial_state = per_meter.withColumns({"total": col("kept"), "rounds": lit(0)})
    state = with_moments(materialize(initial_state))
    has_outliers = is_outlier(low) | is_outlier(high)
    next_round = F.max("rounds") + 1
    while not state.where(has_outliers).isEmpty():
        clipped = update_state(
            state.where(has_outliers), ~is_outlier(value), rounds=next_round, **bounds
        )
        state = materialize(
            state.where(~has_outliers).unionByName(with_moments(clipped))
        )
    result_cols = {"discarded": col("total") - col("kept"), "mean_value": mean * scale}
    return state.withColumns(result_cols).select("meter_id", *_LIMITS_SCHEMA)


def meter_limits_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each meter's normal level and limits for validation."""
    return compute_clipped_limits(
        get_current_values(Inputs(spark, data_dir).deliveries())
    )
