"""Track each meter's latest reading and detect registered meters that have stopped reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from gridtally.functions.time import add_duration
from gridtally.operators.joins import lookup_join
from gridtally.plans.readings import is_usable
from gridtally.plans.topology import get_registered_meters
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.tables import Table
from gridtally.streaming.runner import Streams, upsert_streams

LATEST_READINGS_LAYOUT = Layout(cluster_by=("meter_id",))

# A meter is silent if its latest reading lags the fleet-wide latest reading by more than this.
SILENCE_THRESHOLD = timedelta(hours=12)


def track_latest_readings(feeds: Streams, table: Table) -> None:
    """Upsert each meter's latest reading and arrival time, ignoring future-dated readings."""

    def merge(df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_reading", "value_arrival", "latest_value")).alias(
            "newest"
        )
        merged_df = df.groupBy("meter_id").agg(
            latest, F.max("last_arrival").alias("last_arrival")
        )
        return merged_df.select("meter_id", "newest.*", "last_arrival")

    def prepare(deliveries: DataFrame) -> DataFrame:
        reading_ts = col("reading_timestamp")
        arrival_ts = col("arrival_timestamp")
        return deliveries.filter(is_usable() & (reading_ts <= arrival_ts)).select(
            "meter_id",
            reading_ts.alias("last_reading"),
            when(isnotnull("reading_value"), arrival_ts).alias("value_arrival"),
            col("reading_value").alias("latest_value"),
            arrival_ts.alias("last_arrival"),
        )

    upsert_streams(feeds, table, ["meter_id"], prepare, merge)


def flag_silent_meters(latest_readings: DataFrame, topology: DataFrame) -> DataFrame:
    """Return one row per registered meter with its latest reading and an `is_silent` flag."""
    meters = lookup_join(
        get_registered_meters(topology),
        latest_readings.drop("value_arrival"),
        ["meter_id"],
    )
    max_reading_ts = meters.agg(F.max("last_reading")).scalar()
    is_stale = add_duration("last_reading", SILENCE_THRESHOLD) < max_reading_ts
    return meters.withColumn("is_silent", coalesce(is_stale, lit(True)))


def stream_silent_meters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each meter's latest reading and flag registered meters that have stopped reporting."""
    inputs = Inputs(spark, data_dir)
    table = Table(
        spark,
        out_dir or new_scratch_path(spark, "newest-readings"),
        LATEST_READINGS_LAYOUT,
    )
    track_latest_readings(inputs.feed_streams(), table)
    return flag_silent_meters(table.read(), inputs.table("meter_topology"))
