"""Day-ahead forecast of each meter's hourly load.

Hourly load is modelled as a daily level times an hourly shape. The baseline, a simple hourly mean,
lets weekends and faulty days bias both. This model estimates the shape from all days after
normalising by their levels, and the level from recent days of the same type (weekday or weekend).
Both estimates exclude outliers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from gridtally.functions.time import is_weekend
from gridtally.models.features import HOURS_PER_DAY, compute_hourly_means
from gridtally.plans.readings import get_current_values
from gridtally.sources.inputs import Inputs

# Relative deviation from the median at which an hour or a day is treated as an outlier.
_TOLERANCE = 0.25
# Half-life of the exponential decay used to weight past days in the level estimate.
_HALF_LIFE_DAYS = 2.0


def forecast_day(readings: DataFrame, target_date: date) -> DataFrame:
    """Return 24 hourly rows of actual, baseline and forecast values per meter with prior data."""
    hourly_means = compute_hourly_means(
        readings.filter(col("reading_date") <= target_date)
    )
    is_history = col("reading_date") < target_date
    # Mask the target date's values so they cannot leak into the fitted statistics.
    hourly_means = hourly_means.withColumn("past", when(is_history, col("mean")))

    past_count = when(is_history, col("readings"))
    per_hour = (
        _with_level_and_shape(hourly_means, target_date)
        .groupBy("meter_id", "reading_hour")
        .agg(
            F.max(when(~is_history, col("mean"))).alias("actual"),
            F.sum(col("past") * past_count).alias("total"),
            F.sum(past_count).alias("readings"),
            (coalesce(avg("shape"), F.max("usual")) * F.max("next_level")).alias(
                "forecast"
            ),
        )
    )
    entry = struct(
        "actual", (col("total") / col("readings")).alias("baseline"), "forecast"
    )
    per_meter = per_hour.groupBy("meter_id").agg(
        map_from_entries(collect_list(struct("reading_hour", entry))).alias("hours"),
        (F.sum("total") / F.sum("readings")).alias("overall"),
    )
    hour_entry = try_element_at("hours", "reading_hour")
    return (
        per_meter.filter(isnotnull("overall"))
        .withColumn("reading_hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .select(
            "meter_id",
            "reading_hour",
            hour_entry["actual"].alias("actual_value"),
            coalesce(hour_entry["baseline"], "overall").alias("baseline_value"),
            coalesce(hour_entry["forecast"], "overall").alias("forecast_value"),
        )
    )


def _with_level_and_shape(hourly_means: DataFrame, target_date: date) -> DataFrame:
    """Add the hourly median (`usual`), `shape` (null for outliers) and forecast `next_level`."""
    by_meter = Window.partitionBy("meter_id")
    by_meter_hour = Window.partitionBy("meter_id", "reading_hour")
    by_meter_date = Window.partitionBy("meter_id", "reading_date")
    past_mean = col("past")
    hourly_median = col("usual")
    level = col("level")

    def null_if_outlier(value: Column, median: Column) -> Column:
        return when(F.abs(value / median - 1) < _TOLERANCE, value)

    day_type_level = when(
        is_weekend("reading_date") == is_weekend(lit(target_date)), level
    )
    inlier_level = col("counted")
    latest_date = F.max(when(inlier_level.isNotNull(), col("reading_date"))).over(
        by_meter
    )
    age_days = when(inlier_level.isNotNull(), datediff(latest_date, "reading_date"))
    weight = col("weight")
    weighted_level = F.sum(inlier_level * weight).over(by_meter) / F.sum(weight).over(
        by_meter
    )
    # Repartition by meter so all windows share one shuffle; a meter has at most 24 rows per day.
    return (
        hourly_means.repartition("meter_id")
        .withColumn("usual", F.median(past_mean).over(by_meter_hour))
        .withColumn("level", F.median(past_mean / hourly_median).over(by_meter_date))
        .withColumn("shape", null_if_outlier(past_mean / level, hourly_median))
        .withColumn(
            "counted",
            null_if_outlier(day_type_level, F.median(day_type_level).over(by_meter)),
        )
        .withColumn("weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS))
        .withColumn("next_level", coalesce(weighted_level, lit(1.0)))
    )


def meter_day_ahead_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 6)
) -> DataFrame:
    """Forecast every meter's hourly load for `day` and return it alongside the actuals."""
    return forecast_day(get_current_values(Inputs(spark, data_dir).deliveries()), day)
