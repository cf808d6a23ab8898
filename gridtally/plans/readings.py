"""Merge deliveries into current readings.

A delivery is one row of a feed. A reading is keyed by meter and timestamp, and can have any number
of deliveries from any feed. Its value is the latest non-null value by arrival time; ties go to the
largest value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    monotonically_increasing_id,
    struct,
    when,
)

from gridtally.functions.time import DAY, utc_date, utc_hour
from gridtally.functions.values import all_not_null, latest_value
from gridtally.operators.reshape import spread_to_columns
from gridtally.operators.upsert import (
    shuffle_changes,
    merge_latest_values,
    drop_merge_metadata,
)
from gridtally.sources.layout import Layout
from gridtally.sources.schemas import DELIVERY_COLUMNS

READING_KEY = ("meter_id", "reading_timestamp")

# Maps each meter channel to its column name.
CHANNELS = {
    "A": "reading_type_a",
    "B": "reading_type_b",
    "C": "reading_type_c",
    "D": "reading_type_d",
}

# Valid value range for a working meter (inclusive).
LOWEST_VALUE, HIGHEST_VALUE = 10.0, 500.0
# Values have two decimal places, so half of 0.01 absorbs floating-point error in comparisons.
VALUE_TOLERANCE = 0.005

# Bounds on the delay from a reading to its first delivery. Outside them, the meter clock is wrong.
EARLIEST_DELIVERY = -DAY
LATEST_DELIVERY = 365 * DAY

READINGS_LAYOUT = Layout(
    "reading_date", (("reading_hour", "reading_timestamp"), "meter_id"), in_parts=True
)


def is_usable() -> Column:
    """Check that a delivery has the non-null key and arrival timestamp needed to merge it."""
    return all_not_null(*READING_KEY, "arrival_timestamp")


def is_plausible() -> Column:
    """Check that the value is in the valid range for a working meter. False for NaN."""
    return col("reading_value").between(LOWEST_VALUE, HIGHEST_VALUE)


def reading_date() -> Column:
    return utc_date("reading_timestamp").alias("reading_date")


def reading_hour() -> Column:
    return utc_hour("reading_timestamp").alias("reading_hour")


def estimate_batch_count(deliveries: DataFrame) -> int:
    """Estimate the number of distinct arrival times, which bounds the arrivals per reading."""
    return deliveries.agg(approx_count_distinct("arrival_timestamp")).first()[0]


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add the UTC `reading_date` and `reading_hour`."""
    return df.select("*", reading_date(), reading_hour())


def shape(deliveries: DataFrame) -> DataFrame:
    """Add the channel, date and hour columns to each delivery. Supports streaming DataFrames."""
    return with_time_keys(
        spread_to_columns(deliveries, "reading_type", "reading_value", CHANNELS)
    )


def to_changes(deliveries: DataFrame) -> DataFrame:
    """Convert usable deliveries to the input schema of `merge_readings`."""
    return shape(deliveries.filter(is_usable()).select(*DELIVERY_COLUMNS))


def shuffle_by_reading(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Apply `shuffle_changes` to deliveries, which may include one stored row per reading."""
    pruned = changes.drop("reading_date", "reading_hour")
    keys = [*READING_KEY, *extra_keys]
    return shuffle_changes(
        pruned, keys, "arrival_timestamp", "reading_value", serial="meter_id"
    )


def merge_readings(changes: DataFrame) -> DataFrame:
    """Merge changes, and any previous output of this function, into one row per reading.

    The value, type and channel columns each keep their latest non-null value independently.
    """
    # Date and hour are derived from the key, so drop them to reduce shuffle size.
    pruned = changes.drop("reading_date", "reading_hour")
    return with_time_keys(
        merge_latest_values(pruned, READING_KEY, ["arrival_timestamp"])
    )


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Apply `merge_readings` to usable deliveries, packing large inputs for the shuffle."""
    usable = deliveries.filter(is_usable()).select(*DELIVERY_COLUMNS)
    return merge_readings(shape(shuffle_by_reading(usable)))


def merge_with_rejects(deliveries: DataFrame) -> DataFrame:
    """Merge usable deliveries as in `merge_readings` and reject the rest, in a single pass.

    Each rejected delivery gets its own row, with the original record in the `rejected` struct.
    """
    # The row ID keeps duplicate rejects from being merged. It is stable if the scan is rerun.
    with_row_id = deliveries.withColumn("_row", monotonically_increasing_id())
    extra_cols = [name for name in with_row_id.columns if name not in DELIVERY_COLUMNS]
    reject_only_cols = {name: when(~is_usable(), col(name)) for name in extra_cols}
    shuffled = shuffle_by_reading(with_row_id.withColumns(reject_only_cols), "_row")
    with_channels = spread_to_columns(
        shuffled, "reading_type", "reading_value", CHANNELS
    )
    merged = merge_latest_values(
        with_channels, [*READING_KEY, *extra_cols], ["arrival_timestamp"]
    )
    # Each reject is the only row in its group, so the merge leaves its columns unchanged.
    rejected = when(~is_usable(), struct(*deliveries.columns))
    return with_time_keys(merged.withColumn("rejected", rejected).drop(*extra_cols))


def get_current_readings(deliveries: DataFrame) -> DataFrame:
    """Return one row per reading, with value, type, latest arrival, channels, date and hour."""
    return drop_merge_metadata(merge_readings(to_changes(deliveries)))


def get_current_values(deliveries: DataFrame) -> DataFrame:
    """Return the `get_current_readings` columns that most jobs need: key, value, date and hour."""
    value = latest_value("reading_value", "arrival_timestamp").alias("reading_value")
    return with_time_keys(
        deliveries.filter(is_usable()).groupBy(*READING_KEY).agg(value)
    )
