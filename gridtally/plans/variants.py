"""Variants of the current readings for consumers that need other merge rules or formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from gridtally.functions.values import latest_entry, latest_value
from gridtally.operators.reshape import unpivot_structs
from gridtally.operators.upsert import latest_rows
from gridtally.plans.readings import (
    CHANNELS,
    READING_KEY,
    shuffle_by_reading,
    is_usable,
    reading_date,
    shape,
)
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.merges import upsert_into
from gridtally.sources.tables import Table

LATEST_ROWS_LAYOUT = Layout(
    "reading_date", ("reading_timestamp", "meter_id"), in_parts=True
)


def upsert_whole_rows(table: Table, deliveries: DataFrame) -> None:
    """Upsert each reading's latest delivery as a full row; ties go to largest value, then type."""

    def merge(df: DataFrame) -> DataFrame:
        order_by = ["arrival_timestamp", "reading_value", "reading_type"]
        latest = latest_rows(shuffle_by_reading(df), READING_KEY, order_by)
        return latest.select("*", reading_date())

    changes = deliveries.filter(is_usable()).select("*", reading_date())
    upsert_into(table, changes, READING_KEY, merge)


def merge_by_feed_priority(deliveries: DataFrame) -> DataFrame:
    """Return current readings and each value's source, breaking ties by the highest `feed`."""
    order_by = struct("arrival_timestamp", "feed")
    latest = latest_entry("reading_value", order_by)
    return (
        shape(deliveries.filter(is_usable()))
        .groupBy(*READING_KEY)
        .agg(
            latest["value"].alias("reading_value"),
            latest["as_of"]["feed"].alias("value_feed"),
            latest["as_of"]["arrival_timestamp"].alias("value_arrival"),
            *[
                latest_value(column, order_by).alias(column)
                for column in CHANNELS.values()
            ],
            count("*").alias("deliveries"),
        )
    )


def unpivot_channels(deliveries: DataFrame) -> DataFrame:
    """Return one row per reading and channel, with its value and arrival time (null if missing)."""
    entries = [
        latest_entry(name, "arrival_timestamp").alias(name)
        for name in CHANNELS.values()
    ]
    wide = shape(deliveries.filter(is_usable())).groupBy(*READING_KEY).agg(*entries)
    return unpivot_structs(wide, "channel", CHANNELS).select(
        *READING_KEY,
        "channel",
        col("value").alias("channel_value"),
        col("as_of").alias("channel_arrival"),
    )


def latest_row_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each feed in order, replacing full rows so that nulls overwrite existing values."""
    table = Table(
        spark, out_dir or new_scratch_path(spark, "latest-rows"), LATEST_ROWS_LAYOUT
    )
    for feed in Inputs(spark, data_dir).feeds().values():
        upsert_whole_rows(table, feed)
    return table.read().drop("reading_date")


def feed_priority_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current readings with the feed number as tie-breaker."""
    return merge_by_feed_priority(Inputs(spark, data_dir).deliveries())


def channel_rows_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current readings in long format, with one row for each of the four channels."""
    table = Table(
        spark,
        out_dir or new_scratch_path(spark, "channel-rows"),
        Layout(file_bytes=None),
    )
    table.overwrite(unpivot_channels(Inputs(spark, data_dir).deliveries()))
    return table.read()
