"""Per-feed volume and value range over sliding windows, stored as quarter-hour aggregates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, window

from gridtally.functions.time import QUARTER_HOUR, floor_time
from gridtally.functions.values import ColumnOrName, is_finite
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.tables import Table
from gridtally.streaming.runner import Streams, upsert_streams

TRAFFIC_LAYOUT = Layout(cluster_by=("slot_start",))


def track_traffic(feeds: Streams, table: Table) -> None:
    """Maintain row counts, null counts and min/max finite values per feed and quarter-hour."""

    def prepare(deliveries: DataFrame) -> DataFrame:
        finite_value = when(is_finite("reading_value"), col("reading_value"))
        return deliveries.filter(isnotnull("reading_timestamp")).select(
            "feed",
            floor_time("reading_timestamp", QUARTER_HOUR).alias("slot_start"),
            lit(1).alias("row_count"),
            isnull("reading_value").cast("int").alias("null_values"),
            finite_value.alias("min_value"),
            finite_value.alias("max_value"),
        )

    merge = partial(_aggregate_traffic, period="slot_start")
    upsert_streams(
        feeds, table, ["feed", "slot_start"], prepare, merge, idempotent=False
    )


def compute_sliding_traffic(quarter_hour_stats: DataFrame) -> DataFrame:
    """Roll up into one-hour windows sliding by 15 minutes, without replicating raw deliveries."""
    windows = _aggregate_traffic(
        quarter_hour_stats, window("slot_start", "1 hour", "15 minutes")
    )
    bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows.select(
        "feed", *bounds, "row_count", "null_values", "min_value", "max_value"
    )


def _aggregate_traffic(rows: DataFrame, period: ColumnOrName) -> DataFrame:
    return rows.groupBy("feed", period).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_values").alias("null_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def stream_sliding_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each feed's volume and value range in one-hour windows that slide by 15 minutes."""
    table = Table(spark, out_dir or new_scratch_path(spark, "traffic"), TRAFFIC_LAYOUT)
    track_traffic(Inputs(spark, data_dir).feed_streams(), table)
    return compute_sliding_traffic(table.read())
