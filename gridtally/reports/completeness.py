"""Completeness reports that compare expected readings with delivered readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from gridtally.functions.time import (
    QUARTER_HOUR,
    QUARTER_HOURS_PER_DAY,
    is_on_quarter_hour,
    period_index,
    period_offset,
    period_start,
    utc,
)
from gridtally.functions.values import all_of, is_finite
from gridtally.operators import slots
from gridtally.operators.reshape import explode_timestamps
from gridtally.operators.skew import repartition_for_explode
from gridtally.plans.readings import (
    CHANNELS,
    READING_KEY,
    get_current_values,
    is_usable,
    reading_date,
    shape,
)
from gridtally.plans.topology import get_registered_meters
from gridtally.sources.inputs import Inputs

# Maximum gap to fill by linear interpolation, in 15-minute ticks.
MAX_INTERPOLATED_GAP = 8


def build_reading_grid(
    deliveries: DataFrame, meters: DataFrame, first: datetime, last: datetime
) -> DataFrame:
    """Return the delivery count and first arrival per meter and tick from `first` to `last`."""
    meters = repartition_for_explode(
        meters, "meter_id", growth=lit((last - first) // QUARTER_HOUR + 1)
    )
    expected = explode_timestamps(
        meters, "reading_timestamp", first, last, QUARTER_HOUR
    )
    timestamp = col("reading_timestamp")
    on_grid = period_offset(timestamp, QUARTER_HOUR) == period_offset(
        lit(first), QUARTER_HOUR
    )
    delivered = deliveries.filter(
        is_usable() & timestamp.between(first, last) & on_grid
    )
    # Union the grid with the deliveries and aggregate once. Only grid rows have a null arrival.
    arrival = col("arrival_timestamp")
    return (
        delivered.select(*READING_KEY, arrival)
        .unionByName(expected, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            count(arrival).alias("deliveries"),
            F.min(arrival).alias("first_arrival"),
            bool_or(arrival.isNull()).alias("expected"),
        )
        .filter("expected")
        .drop("expected")
    )


def find_reading_gaps(deliveries: DataFrame) -> DataFrame:
    """Find each meter's maximal runs of empty 15-minute slots between two slots with a value."""
    non_null = deliveries.filter(is_usable() & isnotnull("reading_value"))
    filled = slots.find_occupied_ranges(
        non_null, ["meter_id"], period_index("reading_timestamp", QUARTER_HOUR)
    )
    return slots.find_range_gaps(filled, ["meter_id"]).select(
        "meter_id",
        period_start("first_slot", QUARTER_HOUR).alias("gap_start"),
        period_start("end_slot", QUARTER_HOUR).alias("gap_end"),
        (col("end_slot") - col("first_slot")).alias("missing_slots"),
    )


def interpolate_gaps(
    readings: DataFrame, max_gap: int = MAX_INTERPOLATED_GAP
) -> DataFrame:
    """Linearly interpolate the missing values in gaps of at most `max_gap` ticks."""
    value = col("reading_value")
    tick = col("tick")
    gap = col("gap_ticks")
    # Only tick-aligned readings are used, so the window holds at most 96 rows per meter and day.
    observed = readings.filter(
        is_on_quarter_hour("reading_timestamp") & is_finite(value)
    ).select(
        "meter_id", period_index("reading_timestamp", QUARTER_HOUR).alias("tick"), value
    )
    meter_window = Window.partitionBy("meter_id").orderBy(tick)
    return (
        observed.withColumns(
            {
                "gap_ticks": lead(tick).over(meter_window) - tick - 1,
                "rise": lead(value).over(meter_window) - value,
            }
        )
        .filter(gap.between(1, max_gap))
        .withColumn("step", explode(sequence(lit(1), gap)))
        .select(
            "meter_id",
            period_start(tick + col("step"), QUARTER_HOUR).alias("reading_timestamp"),
            (value + col("rise") * col("step") / (gap + 1)).alias("estimated_value"),
            gap.cast("int").alias("gap_ticks"),
        )
    )


def compute_daily_completeness(deliveries: DataFrame) -> DataFrame:
    """Compute reading counts, channel coverage and 15-minute slot coverage per meter and date."""
    has_value = [
        bool_or(isnotnull(name)).alias(name)
        for name in ("reading_value", *CHANNELS.values())
    ]
    readings = (
        shape(deliveries.filter(is_usable())).groupBy(*READING_KEY).agg(*has_value)
    )

    slot = pmod(
        period_index("reading_timestamp", QUARTER_HOUR), lit(QUARTER_HOURS_PER_DAY)
    )
    slot_masks = [
        when(
            col("reading_value") & (slots.word_index(slot) == word),
            slots.slot_bit(slot),
        )
        for word in range(QUARTER_HOURS_PER_DAY // slots.SLOTS_PER_WORD)
    ]
    filled_count = sum(
        bit_count(bit_or(mask.otherwise(0))) for mask in slot_masks
    ).cast("long")
    return readings.groupBy("meter_id", reading_date()).agg(
        count("*").alias("readings"),
        count_if(~is_on_quarter_hour("reading_timestamp")).alias("off_tick_readings"),
        count_if(all_of(map(col, CHANNELS.values()))).alias("four_channel_readings"),
        filled_count.alias("slots_filled"),
        (filled_count / QUARTER_HOURS_PER_DAY).alias("completeness"),
    )


def expected_reading_grid(
    spark: SparkSession,
    data_dir: str,
    first: datetime = utc(2024, 2, 26),
    last: datetime = utc(2024, 3, 7),
) -> DataFrame:
    """Build a grid of every registered meter and tick in a period, with delivery counts."""
    inputs = Inputs(spark, data_dir)
    meters = get_registered_meters(inputs.table("meter_topology"))
    return build_reading_grid(inputs.deliveries(), meters, first, last)


def reading_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive 15-minute slots in which a meter delivered no value."""
    return find_reading_gaps(Inputs(spark, data_dir).deliveries())


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the missing readings in gaps of up to two hours."""
    return interpolate_gaps(get_current_values(Inputs(spark, data_dir).deliveries()))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's daily completeness across 15-minute slots and channels."""
    return compute_daily_completeness(Inputs(spark, data_dir).deliveries())
