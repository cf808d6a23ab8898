"""Audit reports on reading corrections: version history, tie conflicts and upsert metrics."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from gridtally.functions.time import DAY, floor_time, add_duration
from gridtally.functions.values import bit_mask, is_distinct_from, latest_value
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.operators.sampling import sample_exactly
from gridtally.operators.skew import repartition_by_size, split_large_groups
from gridtally.plans.readings import (
    CHANNELS,
    READING_KEY,
    estimate_batch_count,
    get_current_values,
    is_usable,
    reading_date,
)
from gridtally.sources.inputs import Inputs

# Delay from the end of a day to the cutoffs for its first and interim statements.
FIRST_STATEMENT_DELAY = timedelta(hours=1)
INTERIM_STATEMENT_DELAY = timedelta(hours=72)

_CHANNEL_KEY = (*READING_KEY, "reading_type")


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of corrected readings, with validity based on arrival time."""
    with_running_aggs = _running_agg_by_arrival(deliveries)
    updates = with_running_aggs(
        _offers(deliveries.filter(isnotnull("reading_value"))),
        previous=RunningAggregate(
            F.max, struct("arrival_timestamp", "reading_value"), "before"
        ),
        offers=RunningAggregate(F.sum, lit(1), "whole"),
    )
    versions = with_running_aggs(
        updates.filter(
            (col("offers") > 1)
            & is_distinct_from("reading_value", "previous.reading_value")
        ),
        version_no=RunningAggregate(F.sum, lit(1), "through"),
        valid_to=RunningAggregate(F.min, "arrival_timestamp", "after"),
    )
    return versions.filter((col("version_no") > 1) | isnotnull("valid_to")).select(
        *READING_KEY,
        col("version_no").cast("int"),
        "reading_value",
        col("arrival_timestamp").alias("valid_from"),
        "valid_to",
    )


def compute_upsert_metrics(deliveries: DataFrame) -> DataFrame:
    """Count inserted, corrected and unchanged readings, and affected dates, per arrival time."""
    has_value = isnotnull("reading_value")
    candidate = struct(
        has_value.alias("has_value"), "arrival_timestamp", "reading_value"
    )
    with_running_aggs = _running_agg_by_arrival(deliveries)
    updates = with_running_aggs(
        _offers(deliveries), standing=RunningAggregate(F.max, candidate, "before")
    )
    outcome = (
        when(isnull("standing"), "inserted")
        .when(
            has_value & is_distinct_from("reading_value", "standing.reading_value"),
            "corrected",
        )
        .otherwise("unchanged")
    )
    outcomes = ("inserted", "corrected", "unchanged")
    per_date = (
        updates.withColumn("outcome", outcome)
        .groupBy("arrival_timestamp", reading_date())
        .agg(
            F.sum("row_count").alias("row_count"),
            *[count_if(col("outcome") == name).alias(name) for name in outcomes],
        )
    )
    return per_date.groupBy("arrival_timestamp").agg(
        *[F.sum(name).alias(name) for name in ("row_count", *outcomes)],
        count_if(col("inserted") + col("corrected") > 0).alias("dates_touched"),
    )


def find_tie_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find reading channels that have multiple distinct values at their latest arrival time."""
    is_valid = (
        is_usable() & isnotnull("reading_value") & col("reading_type").isin(*CHANNELS)
    )
    regular, skewed = split_large_groups(deliveries.filter(is_valid), READING_KEY)
    # All three aggregations reuse one shuffle by reading key; only skewed keys need three shuffles.
    conflicts = _find_latest_ties(repartition_by_size(regular, *READING_KEY))
    return (
        conflicts
        if skewed is None
        else conflicts.unionByName(_find_latest_ties(skewed))
    )


def _find_latest_ties(deliveries: DataFrame) -> DataFrame:
    metrics = {
        "distinct_values": count("*"),
        "low_value": F.min("reading_value"),
        "high_value": F.max("reading_value"),
        "feed_count": bit_count(bit_or("feeds")),
    }
    return (
        deliveries.groupBy(*_CHANNEL_KEY, "arrival_timestamp", "reading_value")
        .agg(bit_or(bit_mask("feed")).alias("feeds"))
        .groupBy(*_CHANNEL_KEY, "arrival_timestamp")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .groupBy(*_CHANNEL_KEY)
        .agg(
            F.max("arrival_timestamp").alias("arrival_timestamp"),
            *[max_by(name, "arrival_timestamp").alias(name) for name in metrics],
        )
        .filter(col("distinct_values") > 1)
    )


def compute_as_of_totals(deliveries: DataFrame) -> DataFrame:
    """Compute each meter's daily total as of the first statement, the interim statement and now."""

    def value_as_of(statement_delay: timedelta) -> Column:
        cutoff = add_duration(
            floor_time("reading_timestamp", DAY), DAY + statement_delay
        )
        known_value = when(col("arrival_timestamp") <= cutoff, col("reading_value"))
        return latest_value(known_value, "arrival_timestamp")

    values = {
        "first": value_as_of(FIRST_STATEMENT_DELAY),
        "interim": value_as_of(INTERIM_STATEMENT_DELAY),
        "final": latest_value("reading_value", "arrival_timestamp"),
    }
    return (
        deliveries.filter(is_usable())
        .groupBy(*READING_KEY)
        .agg(*[value.alias(name) for name, value in values.items()])
        .groupBy("meter_id", reading_date())
        .agg(
            *[F.sum(name).alias(f"{name}_sum") for name in values],
            count_if(is_distinct_from("first", "final")).alias("restated_readings"),
        )
    )


def draw_audit_sample(
    deliveries: DataFrame, size: int = 1_000, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of current readings, keyed on meter and timestamp in microseconds."""
    readings = get_current_values(deliveries).select(*READING_KEY, "reading_value")
    keys = ["meter_id", unix_micros("reading_timestamp")]
    return sample_exactly(readings, size, keys, seed, row_estimate=deliveries.count())


def _offers(deliveries: DataFrame) -> DataFrame:
    """Return the maximum value and row count per reading and arrival time."""
    return (
        deliveries.filter(is_usable())
        .groupBy(*READING_KEY, "arrival_timestamp")
        .agg(
            F.max("reading_value").alias("reading_value"), count("*").alias("row_count")
        )
    )


def _running_agg_by_arrival(deliveries: DataFrame) -> Callable[..., DataFrame]:
    """Bind `with_running` to the reading key and arrival order.

    Each reading has at most one row per batch, so the batch count bounds the group size.
    """
    order_by = ["arrival_timestamp"]
    batch_count = estimate_batch_count(deliveries)
    return partial(
        with_running, keys=READING_KEY, order=order_by, largest_group=batch_count
    )


def reading_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit trail of corrected readings: each value and its validity interval."""
    return build_version_history(Inputs(spark, data_dir).deliveries())


def batch_upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each delivered batch inserted, corrected or left unchanged."""
    return compute_upsert_metrics(Inputs(spark, data_dir).deliveries())


def sequence_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting channel values that arrival order alone cannot resolve."""
    return find_tie_conflicts(Inputs(spark, data_dir).deliveries())


def daily_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily consumption as of one hour after the day ends, three days after, and now."""
    return compute_as_of_totals(Inputs(spark, data_dir).deliveries())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 1,000 current readings for auditing."""
    return draw_audit_sample(Inputs(spark, data_dir).deliveries())
