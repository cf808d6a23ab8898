"""Per-meter consumption: channel, monthly and rolling 24-hour totals, and load duration curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from gridtally.functions.time import HOUR, period_index, period_start
from gridtally.functions.values import is_finite
from gridtally.operators.percentiles import exact_percentiles
from gridtally.operators.rollups import summarize
from gridtally.plans.enrichment import get_enriched_values
from gridtally.plans.readings import CHANNELS, get_current_readings, get_current_values
from gridtally.sources.inputs import Inputs

DURATION_SHARES = (1, 5, 25, 50, 75, 95, 100)


def compute_channel_totals(readings: DataFrame) -> DataFrame:
    """Sum each channel per meter and date, with the total across channels in `sum_all`."""
    sum_cols = {
        f"sum_{channel.lower()}": column for channel, column in CHANNELS.items()
    }
    sum_all = sum(coalesce(name, lit(0.0)) for name in sum_cols)
    totals = summarize(readings, ["meter_id", "reading_date"], sum_cols)
    return totals.withColumn("sum_all", when(coalesce(*sum_cols).isNotNull(), sum_all))


def build_monthly_statement(enriched: DataFrame) -> DataFrame:
    """Compute scaled consumption and its peak (earliest if tied) per meter, month and region."""
    scaled = col("reading_value_multiplier")
    tie_breaker = -unix_micros("reading_timestamp")
    peak = F.max(
        when(scaled.isNotNull(), struct(scaled, tie_breaker.alias("earliness")))
    )
    month = trunc("reading_date", "month").alias("month_start")
    return enriched.groupBy("meter_id", month, "region").agg(
        count("*").alias("readings"),
        count_if(scaled.isNull()).alias("unscaled_readings"),
        F.round(F.sum(scaled), 2).alias("scaled_total"),
        F.max(scaled).alias("peak_value"),
        timestamp_micros(-peak["earliness"]).alias("peak_timestamp"),
    )


def compute_rolling_24h_totals(readings: DataFrame) -> DataFrame:
    """Compute hourly, rolling 24-hour and 24-hour-lagged sums per meter and hour with a value."""
    hourly = summarize(
        readings.filter(isnotnull("reading_value")),
        ["meter_id", period_index("reading_timestamp", HOUR).alias("hour")],
        {"hour_sum": "reading_value"},
    )
    meter_window = Window.partitionBy("meter_id").orderBy("hour")
    rolling_window = meter_window.rangeBetween(-23, 0)
    return hourly.select(
        "meter_id",
        period_start("hour", HOUR).alias("hour_start"),
        "hour_sum",
        F.sum("hour_sum").over(rolling_window).alias("rolling_sum"),
        count("*").over(rolling_window).cast("int").alias("hours_present"),
        F.max("hour_sum")
        .over(meter_window.rangeBetween(-24, -24))
        .alias("day_before_sum"),
    )


def compute_duration_curve(
    readings: DataFrame, percents: Sequence[int] = DURATION_SHARES
) -> DataFrame:
    """Compute the value met or exceeded by each given percentage of a meter's finite readings."""
    finite = readings.filter(is_finite("reading_value"))
    negated = finite.withColumn("negated", 0 - col("reading_value"))
    curves = exact_percentiles(
        negated, ["meter_id"], ["reading_timestamp"], "negated", percents
    )
    points = explode(map_from_arrays(lit(list(percents)), "percentiles"))
    return curves.select("*", points.alias("share_percent", "negated")).select(
        "meter_id",
        "share_percent",
        col("row_count").alias("readings"),
        (0 - col("negated")).alias("reading_value"),
    )


def channel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each of the four channels per meter and day, after corrections."""
    return compute_channel_totals(
        get_current_readings(Inputs(spark, data_dir).deliveries())
    )


def monthly_meter_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's monthly scaled consumption and peak by region, for billing."""
    return build_monthly_statement(get_enriched_values(Inputs(spark, data_dir)))


def rolling_day_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's rolling 24-hour total and its total for the same hour a day earlier."""
    return compute_rolling_24h_totals(
        get_current_values(Inputs(spark, data_dir).deliveries())
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that each meter meets or exceeds in fixed percentages of its readings."""
    return compute_duration_curve(
        get_current_values(Inputs(spark, data_dir).deliveries())
    )
