"""Estimate readings for gaps that are too long for linear interpolation.

    estimate = usual_value * region_index * meter_index

`usual_value` is the meter's baseline: its median for that hour and day type (weekday or weekend).
`region_index` is the ratio of actual to baseline values for the region's other meters in the same
hour, and `meter_index` is the meter's own region-adjusted ratio over the rest of that day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    max_by,
    median,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from gridtally.functions.time import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_time,
    is_weekend,
    period_index,
    period_start,
    add_duration,
)
from gridtally.functions.values import is_finite, latest_value
from gridtally.models.features import HOURS_PER_DAY
from gridtally.operators import slots
from gridtally.operators.joins import lookup_join
from gridtally.operators.sets import union_all
from gridtally.operators.skew import repartition_for_explode
from gridtally.plans.enrichment import with_latest_region
from gridtally.plans.readings import (
    EARLIEST_DELIVERY,
    LATEST_DELIVERY,
    READING_KEY,
    is_plausible,
    is_usable,
    with_time_keys,
)
from gridtally.reports.completeness import MAX_INTERPOLATED_GAP, interpolate_gaps
from gridtally.scratch import materialize_lookup, materialize
from gridtally.sources.inputs import Inputs

# Smoothing prior: shrink each index towards 1 as if this many extra hours matched the baseline.
_PRIOR_HOURS = 4
# A longer gap between readings starts a new segment, whose clock is validated separately.
_CLOCK_JUMP_THRESHOLD = 31 * DAY

_REGION_HOUR_KEY = ("region", "reading_date", "reading_hour")
_METER_DAY_KEY = ("meter_id", "reading_date")


def estimate_long_gaps(
    readings: DataFrame, topology: DataFrame, gap_threshold: int = MAX_INTERPOLATED_GAP
) -> DataFrame:
    """Return an estimate for each tick in gaps of more than `gap_threshold` ticks between readings.

    `readings` comes from `resample_to_quarter_hours`. Materialize it first, as it is read repeatedly.
    """
    by_hour = readings.groupBy(*_METER_DAY_KEY, "reading_hour", "plausible")
    hourly_means = materialize(by_hour.agg(avg("reading_value").alias("mean")))
    hourly_medians = materialize(_compute_hourly_medians(hourly_means))

    hour_start = period_start(
        unix_date("reading_date") * HOURS_PER_DAY + col("reading_hour"), HOUR
    )
    ratios = _with_hourly_median(
        hourly_means.filter("plausible"), hourly_medians
    ).select(
        *_METER_DAY_KEY,
        "reading_hour",
        hour_start.alias("hour_start"),
        (col("mean") / col("usual_value")).alias("ratio"),
    )
    ratios = materialize(with_latest_region(ratios, topology, "hour_start"))
    region_index = _smoothed_ratio(col("ratio")).alias("region_index")
    region_indices = materialize_lookup(
        ratios.groupBy(*_REGION_HOUR_KEY).agg(region_index)
    )
    adjusted_ratio = col("ratio") / coalesce("region_index", lit(1.0))
    meter_indices = (
        lookup_join(ratios, region_indices, _REGION_HOUR_KEY)
        .groupBy(*_METER_DAY_KEY)
        .agg(_smoothed_ratio(adjusted_ratio).alias("meter_index"))
    )

    ticks = with_latest_region(
        _explode_gaps(readings, gap_threshold), topology, "reading_timestamp"
    )
    ticks = lookup_join(
        _with_hourly_median(ticks, hourly_medians), region_indices, _REGION_HOUR_KEY
    )
    ticks = lookup_join(ticks, meter_indices, _METER_DAY_KEY).fillna(
        1.0, ["region_index", "meter_index"]
    )
    estimate = col("usual_value") * col("region_index") * col("meter_index")
    return ticks.select(
        *READING_KEY,
        estimate.alias("estimated_value"),
        "gap_ticks",
        "region",
        "usual_value",
        "region_index",
        "meter_index",
    )


def fill_series_gaps(readings: DataFrame, topology: DataFrame) -> DataFrame:
    """Return a value and its `quality` for every quarter-hour from a meter's first to its last.

    * "actual": the sum of the quarter-hour's plausible readings.
    * "interpolated", "estimated": no plausible readings, in a short or a long gap respectively.
    * "implausible": the unmodified readings of a meter that has no plausible readings at all.
    * "wrong_clock": real consumption with an invalid timestamp. Excluded from gap detection.

    `readings` is the materialized output of `resample_to_quarter_hours`.
    """
    has_plausible = bool_or("plausible").over(Window.partitionBy("meter_id"))
    usable_readings = materialize(
        readings.withColumn("usable", col("plausible") | ~has_plausible).filter(
            "usable"
        )
    )
    valid_clock_readings = usable_readings.filter(~col("wrong_clock"))
    observed_quality = (
        when(col("wrong_clock"), "wrong_clock")
        .when(col("plausible"), "actual")
        .otherwise("implausible")
    )
    sources = [
        (usable_readings, "reading_value", observed_quality),
        (
            interpolate_gaps(valid_clock_readings),
            "estimated_value",
            lit("interpolated"),
        ),
        (
            estimate_long_gaps(valid_clock_readings, topology),
            "estimated_value",
            lit("estimated"),
        ),
    ]
    return union_all(
        df.select(*READING_KEY, col(value_col).alias("value"), quality.alias("quality"))
        for df, value_col, quality in sources
    )


def resample_to_quarter_hours(deliveries: DataFrame) -> DataFrame:
    """Aggregate finite readings by meter and quarter-hour, including unaligned and late ones.

    `reading_value` is the sum of the plausible readings. If there are none, `plausible` is false
    and the implausible readings are summed instead. See `_with_wrong_clock_flag` for `wrong_clock`.
    """
    timestamp = col("reading_timestamp")
    value = col("reading_value")
    readings = (
        deliveries.filter(is_usable())
        .groupBy(*READING_KEY)
        .agg(
            latest_value(value, "arrival_timestamp").alias("reading_value"),
            F.min("arrival_timestamp").alias("first_arrival"),
        )
    )
    is_on_time = col("first_arrival").between(
        add_duration(timestamp, EARLIEST_DELIVERY),
        add_duration(timestamp, LATEST_DELIVERY),
    )
    resampled = (
        readings.filter(is_finite(value))
        .groupBy(
            "meter_id", floor_time(timestamp, QUARTER_HOUR).alias("reading_timestamp")
        )
        .agg(
            coalesce(F.sum(when(is_plausible(), value)), F.sum(value)).alias(
                "reading_value"
            ),
            bool_or(is_plausible()).alias("plausible"),
            bool_or(is_on_time).alias("in_time"),
        )
    )
    return with_time_keys(_with_wrong_clock_flag(resampled).drop("in_time"))


def _with_wrong_clock_flag(readings: DataFrame) -> DataFrame:
    """Add `wrong_clock` to flag invalid timestamps that could otherwise create multi-year gaps.

    Each meter's readings are split into segments at large time jumps. A segment is flagged if none
    of its readings arrived on time, unless it is the meter's largest. A late reading among on-time
    ones, or a full history backfilled years later, is therefore not flagged.
    """
    timestamp = col("reading_timestamp")
    meter_window = Window.partitionBy("meter_id")
    ordered_window = meter_window.orderBy(timestamp)
    segment_window = Window.partitionBy("meter_id", "stretch")
    segment_stats = struct(
        count("*").over(segment_window).alias("points"),
        bool_or("in_time").over(segment_window).alias("timely"),
        "stretch",
    )
    is_wrong_clock = ~col("standing.timely") & (
        col("standing") < F.max("standing").over(meter_window)
    )
    return (
        readings.withColumn(
            "opens",
            timestamp
            > add_duration(lag(timestamp).over(ordered_window), _CLOCK_JUMP_THRESHOLD),
        )
        .withColumn("stretch", count_if("opens").over(ordered_window))
        .withColumn("standing", segment_stats)
        .select(*readings.columns, is_wrong_clock.alias("wrong_clock"))
    )


def _explode_gaps(readings: DataFrame, gap_threshold: int) -> DataFrame:
    occupied_ranges = slots.find_occupied_ranges(
        readings, ["meter_id"], period_index("reading_timestamp", QUARTER_HOUR)
    )
    gap_length = col("end_slot") - col("first_slot")
    gaps = materialize(
        slots.find_range_gaps(occupied_ranges, ["meter_id"]).filter(
            gap_length > gap_threshold
        )
    )
    ticks = (
        repartition_for_explode(gaps, "meter_id", "first_slot", growth=gap_length)
        .withColumn("gap_ticks", gap_length)
        .withColumn("slot", explode(sequence("first_slot", col("end_slot") - 1)))
        .select(
            "meter_id",
            period_start("slot", QUARTER_HOUR).alias("reading_timestamp"),
            "gap_ticks",
        )
    )
    return with_time_keys(ticks)


def _day_type_hour_key(weekend: Column) -> Column:
    return col("reading_hour") + HOURS_PER_DAY * weekend.cast("int")


def _compute_hourly_medians(hourly_means: DataFrame) -> DataFrame:
    """Build a per-meter map of median values, keyed by hour and day type (weekday or weekend).

    Implausible hours are used only if the meter has no plausible ones.
    """
    hour_key = _day_type_hour_key(is_weekend("reading_date")).alias("hour")
    medians_by_plausibility = (
        hourly_means.groupBy("meter_id", "plausible", hour_key)
        .agg(median("mean").alias("median"))
        .groupBy("meter_id", "plausible")
        .agg(
            map_from_entries(collect_list(struct("hour", "median"))).alias("medians"),
            avg("median").alias("overall"),
        )
    )
    return medians_by_plausibility.groupBy("meter_id").agg(
        *[max_by(name, "plausible").alias(name) for name in ("medians", "overall")]
    )


def _with_hourly_median(df: DataFrame, hourly_medians: DataFrame) -> DataFrame:
    """Add `usual_value`, falling back to the other day type, then to the mean of all medians."""
    weekend = is_weekend("reading_date")
    candidates = [
        try_element_at("medians", _day_type_hour_key(day_type))
        for day_type in (weekend, ~weekend)
    ]
    baseline = coalesce(*candidates, "overall").alias("usual_value")
    return lookup_join(df, hourly_medians, ["meter_id"]).select(*df.columns, baseline)


def _smoothed_ratio(ratio: Column) -> Column:
    return (F.sum(ratio) + _PRIOR_HOURS) / (count(ratio) + _PRIOR_HOURS)


def long_gap_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gaps of more than two hours from the meter's own history and its region's load."""
    inputs = Inputs(spark, data_dir)
    readings = materialize(
        resample_to_quarter_hours(inputs.deliveries()).filter(~col("wrong_clock"))
    )
    return estimate_long_gaps(readings, inputs.table("meter_topology"))


def settlement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous settlement series per meter, imputing missing and implausible values."""
    inputs = Inputs(spark, data_dir)
    readings = materialize(resample_to_quarter_hours(inputs.deliveries()))
    return fill_series_gaps(readings, inputs.table("meter_topology"))
