"""Write streams to deduplicated, append-only tables.

`dropDuplicates` would keep every row ever seen in the state store. Instead, each batch is
deduplicated against only the date partitions it affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.time import is_in_dates
from gridtally.functions.values import is_finite
from gridtally.operators.skew import SALT, fits_broadcast, salt_skewed_keys
from gridtally.plans.enrichment import with_latest_region
from gridtally.plans.factors import FACTOR_KEY, get_max_factors
from gridtally.plans.readings import READING_KEY, is_usable, reading_date
from gridtally.scratch import materialize, new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.merges import append_new_rows
from gridtally.sources.schemas import DELIVERY_COLUMNS
from gridtally.sources.tables import Table, collect_distinct_dates
from gridtally.streaming.runner import Batch, Streams, union_batches, drain_streams

LOG_LAYOUT = Layout("reading_date")

OVERLOAD_LIMIT = 1_000.0


def log_distinct_deliveries(feeds: Streams, table: Table) -> None:
    """Append new deliveries, deduplicating across all feeds."""

    def process_batches(batches: Sequence[Batch]) -> None:
        append_new_rows(
            table, union_batches(batches).select(*DELIVERY_COLUMNS, reading_date())
        )

    drain_streams(feeds, table, process_batches)


def detect_overloads(
    deliveries: DataFrame,
    factors: DataFrame,
    topology: DataFrame,
    limit: float = OVERLOAD_LIMIT,
) -> DataFrame:
    """Return distinct deliveries whose value times the day's maximum factor exceeds `limit`.

    `region` comes from the most recently written interval that covers the reading.
    """
    columns = [*READING_KEY, "arrival_timestamp", "reading_value"]
    usable_df = deliveries.filter(is_usable()).select(*columns, reading_date())
    if not fits_broadcast(factors):
        factors = factors.filter(
            is_in_dates(
                "reading_date", collect_distinct_dates(usable_df, "reading_date")
            )
        )
    usable_df, factors = salt_skewed_keys(
        usable_df, [get_max_factors(factors)], FACTOR_KEY
    )
    scaled_value = col("reading_value") * col("voltage_multiplier")
    alerts = materialize(
        usable_df.join(factors, [*FACTOR_KEY, SALT])
        .filter(is_finite(scaled_value) & (scaled_value > limit))
        .select(
            *columns,
            "voltage_multiplier",
            scaled_value.alias("scaled_value"),
            "reading_date",
        )
    )
    return with_latest_region(alerts, topology, "reading_timestamp")


def log_overloads(
    feeds: Streams,
    table: Table,
    factors: DataFrame,
    topology: DataFrame,
    limit: float = OVERLOAD_LIMIT,
) -> None:
    """Append each batch's new `detect_overloads` alerts. Later corrections do not retract them."""

    def process_batches(batches: Sequence[Batch]) -> None:
        alerts = detect_overloads(union_batches(batches), factors, topology, limit)
        append_new_rows(
            table, alerts, [*READING_KEY, "arrival_timestamp", "reading_value"]
        )

    drain_streams(feeds, table, process_batches)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feeds into one log, deduplicating resent and relayed rows."""
    table = Table(spark, out_dir or new_scratch_path(spark, "deliveries"), LOG_LAYOUT)
    log_distinct_deliveries(Inputs(spark, data_dir).feed_streams(), table)
    return table.read().drop("reading_date")


def stream_overload_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert, with factor and region, when a delivery's scaled value exceeds the limit."""
    inputs = Inputs(spark, data_dir)
    table = Table(spark, out_dir or new_scratch_path(spark, "alerts"), LOG_LAYOUT)
    factors = inputs.table("meter_voltage")
    topology = inputs.table("meter_topology")
    log_overloads(inputs.feed_streams(), table, factors, topology)
    return table.read().drop("reading_date")
