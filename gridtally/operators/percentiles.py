"""Exact percentiles over groups of any size.

Uses the nearest-rank method, without interpolation: the p-th percentile of n values is the value
at position ceiling(p * n / 100) in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    expr,
    size,
    sort_array,
    when,
)

from gridtally.functions.values import floor_div
from gridtally.operators.joins import lookup_join
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.operators.skew import split_large_groups
from gridtally.scratch import materialize_lookup, materialize


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return a materialized histogram with the `count` of each distinct value per group."""
    return materialize(df.groupBy(*keys, value).count())


def percentiles_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `row_count`, the `percentiles` array and any `extra_aggs` per group of a histogram."""
    cumulative_counts = with_running(
        histogram,
        keys,
        [value],
        _reached=RunningAggregate(F.sum, "count", "through"),
        _total=RunningAggregate(F.sum, "count", "whole"),
    )
    percentile_exprs = [
        F.min(
            when(col("_reached") >= _nearest_rank(percent, col("_total")), col(value))
        )
        for percent in percents
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        array(*percentile_exprs).alias("percentiles"),
        *extra_aggs,
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    value: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute `row_count` and the `percentiles` array for each group of non-null values.

    Small groups are collected into sorted arrays in a single shuffle. Large groups use a histogram.
    """
    small_groups, large_groups = split_large_groups(df, keys, row_key)
    row_count = size("_sorted").cast("long")
    percentile_exprs = [
        element_at("_sorted", _nearest_rank(percent, row_count).cast("int"))
        for percent in percents
    ]
    result = (
        small_groups.groupBy(*keys)
        .agg(sort_array(collect_list(value)).alias("_sorted"))
        .select(
            *keys,
            row_count.alias("row_count"),
            array(*percentile_exprs).alias("percentiles"),
        )
    )
    if large_groups is None:
        return result
    histogram = value_counts(large_groups, keys, value)
    return result.unionByName(
        percentiles_from_histogram(histogram, keys, value, percents)
    )


def with_median_deviation(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str], value: str
) -> DataFrame:
    """Add the group's `median`, each row's absolute `deviation` and the `median_deviation` (MAD).

    Also adds the group size as `row_count`. The keys and the value must be non-null.
    """

    def with_window_median(
        groups_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{input_col}`)")
        window = Window.partitionBy(*keys)
        return groups_df.withColumns(
            {output_col: median.over(window), "row_count": count("*").over(window)}
        )

    def with_histogram_median(
        groups_df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        medians = percentiles_from_histogram(
            value_counts(groups_df, keys, input_col), keys, input_col, [50]
        )
        medians = medians.select(
            *keys, "row_count", col("percentiles")[0].alias(output_col)
        )
        return lookup_join(
            groups_df.drop("row_count"), materialize_lookup(medians), keys
        )

    def compute_mad(groups_df: DataFrame, with_median) -> DataFrame:
        centred = with_median(groups_df, value, "median")
        centred = centred.withColumn("deviation", F.abs(col(value) - col("median")))
        return with_median(centred, "deviation", "median_deviation")

    small_groups, large_groups = split_large_groups(df, keys, row_key)
    result = compute_mad(small_groups, with_window_median)
    if large_groups is None:
        return result
    return result.unionByName(
        compute_mad(materialize(large_groups), with_histogram_median)
    )


def _nearest_rank(percent: int, row_count: Column) -> Column:
    return floor_div(row_count * percent + 99, 100)
