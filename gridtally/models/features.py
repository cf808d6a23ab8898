"""Model features aggregated from meter readings. Value statistics use only plausible values.

Features are aggregated by time bucket, so a high-volume meter produces no more rows than any
other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridtally.functions.time import QUARTER_HOUR, QUARTER_HOURS_PER_DAY, period_index
from gridtally.functions.values import floor_div
from gridtally.plans.readings import is_plausible

HOURS_PER_DAY = 24
DAY_PARTS = tuple(f"part_{index}" for index in range(6))


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the `mean` and the count of `readings` per meter, date and hour."""
    grouped = readings.filter(is_plausible()).groupBy(
        "meter_id", "reading_date", "reading_hour"
    )
    return grouped.agg(avg("reading_value").alias("mean"), count("*").alias("readings"))


def compute_load_profiles(readings: DataFrame) -> DataFrame:
    """Compute a `profile` of hourly means, scaled to average 1, for meters with all 24 hours."""
    means = col("hours.mean")
    return (
        readings.filter(is_plausible())
        .groupBy("meter_id", "reading_hour")
        .agg(avg("reading_value").alias("mean"))
        .groupBy("meter_id")
        .agg(
            sort_array(collect_list(struct("reading_hour", "mean"))).alias("hours"),
            avg("mean").alias("level"),
        )
        .filter(size("hours") == HOURS_PER_DAY)
        .select(
            "meter_id",
            transform(means, lambda mean: mean / col("level")).alias("profile"),
        )
    )


def compute_meter_day_features(readings: DataFrame) -> DataFrame:
    """Compute features for each meter-day with readings, using only that day's data.

    * `coverage`: fraction of quarter-hours with a value
    * `level`: mean quarter-hour value; `DAY_PARTS` hold the four-hour means relative to it
    * `roughness`: mean absolute relative change between consecutive values
    * `repeat_share`: fraction of those changes that are zero
    * `implausible_share`: fraction of readings outside the plausible range
    """
    slot = pmod(
        period_index("reading_timestamp", QUARTER_HOUR), lit(QUARTER_HOURS_PER_DAY)
    )
    quarter_hours = readings.groupBy(
        "meter_id", "reading_date", slot.alias("slot")
    ).agg(
        avg(when(is_plausible(), col("reading_value"))).alias("value"),
        count("*").alias("readings"),
        count_if(~is_plausible()).alias("implausible"),
    )
    value, step = col("value"), col("step")
    previous = lag(value).over(
        Window.partitionBy("meter_id", "reading_date").orderBy("slot")
    )
    day_part = floor_div("slot", QUARTER_HOURS_PER_DAY // len(DAY_PARTS))
    return (
        quarter_hours.withColumn(
            "step", 2 * F.abs(value - previous) / (value + previous)
        )
        .groupBy("meter_id", "reading_date")
        .agg(
            (count(value) / QUARTER_HOURS_PER_DAY).alias("coverage"),
            avg(value).alias("level"),
            *[
                (avg(when(day_part == index, value)) / avg(value)).alias(name)
                for index, name in enumerate(DAY_PARTS)
            ],
            avg(step).alias("roughness"),
            avg((step == 0).cast("double")).alias("repeat_share"),
            (F.sum("implausible") / F.sum("readings")).alias("implausible_share"),
        )
    )
