"""Meter fleet reports: ID range usage, clock faults and cohort assignment."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from gridtally.functions.draws import uniform_choice, uniform, uniform_int
from gridtally.functions.time import (
    QUARTER_HOUR,
    to_micros,
    is_on_quarter_hour,
    period_offset,
    add_duration,
)
from gridtally.functions.values import floor_div
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.plans.readings import (
    EARLIEST_DELIVERY,
    LATEST_DELIVERY,
    READING_KEY,
    is_usable,
)
from gridtally.reports.feeds import BATCH_SPAN
from gridtally.scratch import materialize
from gridtally.sources.inputs import Inputs

COHORTS = ("A", "B", "C", "D")


def assign_cohorts(
    meters: DataFrame,
    cohorts: Sequence[str] = COHORTS,
    cohort_seed: int = 1,
    minute_seed: int = 2,
) -> DataFrame:
    """Assign each distinct meter a cohort and an upload minute deterministically from its ID."""
    batch_minutes = BATCH_SPAN // timedelta(minutes=1)
    return (
        meters.select("meter_id")
        .dropna()
        .distinct()
        .withColumns(
            {
                "draw": uniform(cohort_seed, "meter_id"),
                "cohort": uniform_choice(cohorts, cohort_seed, "meter_id"),
                "upload_minute": uniform_int(
                    minute_seed, "meter_id", high=batch_minutes
                ),
            }
        )
    )


def classify_id_ranges(deliveries: DataFrame, topology: DataFrame) -> DataFrame:
    """Collapse consecutive meter IDs with the same `status` into ranges.

    An ID is "reporting", "silent" (only registered), "unregistered" (only reporting) or "free".
    Free ranges are derived from gaps between used IDs, so cost does not grow with range width.
    """
    meter_id = col("meter_id")
    observed_ids = deliveries.select(meter_id, lit(True).alias("in_feed")).unionByName(
        topology.select(meter_id, lit(False).alias("in_feed"))
    )
    status = (
        when(bool_and("in_feed"), "unregistered")
        .when(bool_or("in_feed"), "reporting")
        .otherwise("silent")
    )
    ids = materialize(
        observed_ids.dropna().groupBy(meter_id).agg(status.alias("status"))
    )

    next_meter_agg = RunningAggregate(F.min, struct(meter_id, "status"), "after")
    min_id_agg = RunningAggregate(F.min, meter_id, "whole")
    ids_with_next = with_running(
        ids, [], ["meter_id"], next=next_meter_agg, lowest=min_id_agg
    )
    next_id = col("next.meter_id")
    run_continues = (next_id - 1 == meter_id) & (col("next.status") == col("status"))
    run_ends = materialize(ids_with_next.filter(~coalesce(run_continues, lit(False))))
    # Each run starts at the first used ID after the end of the previous run.
    runs = with_running(
        run_ends, [], ["meter_id"], start=RunningAggregate(F.max, next_id, "before")
    )

    def build_range(first_id: Column, last_id: Column, label: Column) -> Column:
        return struct(
            first_id.alias("first_id"), last_id.alias("last_id"), label.alias("status")
        )

    used_range = build_range(coalesce("start", "lowest"), meter_id, col("status"))
    free_range = when(
        next_id - 1 > meter_id, build_range(meter_id + 1, next_id - 1, lit("free"))
    )
    id_count = try_add(try_subtract("last_id", "first_id"), lit(1))
    return runs.select(inline(array_compact(array(used_range, free_range)))).withColumn(
        "id_count", id_count
    )


def find_clock_faults(deliveries: DataFrame) -> DataFrame:
    """Return one row per meter with a reading off the quarter-hour or far from its first arrival.

    `usual_offset_minutes` is the most common whole-minute offset past the quarter-hour among
    misaligned readings (the smallest on ties). `usual_offset_share` is the fraction of them with
    that offset: near 1 for a constant clock offset, and near 1/15 for random reporting times.
    """
    reading_ts = col("reading_timestamp")
    arrival_ts = col("first_arrival")
    offset_minutes = floor_div(
        period_offset(reading_ts, QUARTER_HOUR), to_micros(timedelta(minutes=1))
    )
    offset_counts = (
        deliveries.filter(is_usable())
        .groupBy(*READING_KEY)
        .agg(F.min("arrival_timestamp").alias("first_arrival"))
        .groupBy(
            "meter_id",
            when(~is_on_quarter_hour(reading_ts), offset_minutes.cast("int")).alias(
                "minutes"
            ),
        )
        .agg(
            F.count("*").alias("count"),
            count_if(arrival_ts < add_duration(reading_ts, EARLIEST_DELIVERY)).alias(
                "ahead"
            ),
            count_if(arrival_ts > add_duration(reading_ts, LATEST_DELIVERY)).alias(
                "behind"
            ),
        )
    )
    misaligned_count = when(isnotnull("minutes"), col("count")).otherwise(0)
    fault_counts = {
        "off_tick_readings": F.sum(misaligned_count),
        "readings_far_ahead": F.sum("ahead"),
        "readings_far_behind": F.sum("behind"),
    }
    return (
        offset_counts.groupBy("meter_id")
        .agg(
            F.sum("count").alias("readings"),
            *[count.alias(name) for name, count in fault_counts.items()],
            min_by("minutes", struct(-misaligned_count, "minutes")).alias(
                "usual_offset_minutes"
            ),
            try_divide(F.max(misaligned_count), F.sum(misaligned_count)).alias(
                "usual_offset_share"
            ),
        )
        .filter(greatest(*fault_counts) > 0)
    )


def meter_cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every meter a deterministic trial cohort and an upload minute within the batch."""
    inputs = Inputs(spark, data_dir)
    factors = inputs.table("meter_voltage")
    topology = inputs.table("meter_topology")
    return assign_cohorts(factors.select("meter_id").union(topology.select("meter_id")))


def meter_id_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit meter IDs for ranges that are free, silent or unregistered."""
    inputs = Inputs(spark, data_dir)
    return classify_id_ranges(inputs.deliveries(), inputs.table("meter_topology"))


def meter_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters with clock skew, from minutes to years, so their clocks can be corrected."""
    return find_clock_faults(Inputs(spark, data_dir).deliveries())
