"""Track which deliveries from other feeds are confirmed by the main feed.

A stream-stream outer join would delay unconfirmed rows until the watermark passed, and drop late
rows. Instead, both sides are stored in one table, and each batch recounts the readings it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    unix_micros,
    when,
)

from gridtally.functions.time import DAY, to_micros
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.operators.skew import repartition_by_size, get_large_group_threshold
from gridtally.plans.readings import (
    READING_KEY,
    estimate_batch_count,
    is_usable,
    reading_date,
)
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.tables import Table
from gridtally.streaming.runner import Streams, upsert_streams

CONFIRMATIONS_LAYOUT = Layout("reading_date", READING_KEY, in_parts=True)

# Maximum arrival time difference, in either direction, between a delivery and its confirmation.
CONFIRMATION_WINDOW = DAY


def track_confirmations(feeds: Streams, table: Table, main_feed: int = 1) -> None:
    """Upsert one row per reading and arrival, counting main-feed confirmations of other feeds.

    `checked` flags rows delivered by another feed, and `in_main` flags rows from the main feed.
    """

    def prepare(deliveries: DataFrame) -> DataFrame:
        in_main = col("feed") == main_feed
        flags = [in_main.alias("in_main"), (~in_main).alias("checked")]
        usable_df = deliveries.filter(is_usable())
        return usable_df.select(
            *READING_KEY, "arrival_timestamp", *flags, reading_date()
        )

    upsert_streams(feeds, table, READING_KEY, prepare, _count_confirmations)


def _count_confirmations(rows: DataFrame) -> DataFrame:
    """Count confirmations with a sweep line over each reading's arrivals, avoiding a self-join.

    A main-feed arrival is an event with `side` 0. A checked arrival becomes a window start (-1) and
    a window end (1) event, and is confirmed by the main-feed arrivals between the two.
    """
    side = col("side")
    arrival_ts = col("arrival_timestamp")
    checked = col("checked")
    sides = array(when(checked, -1), when(col("in_main"), 0), when(checked, 1))
    arrivals = rows.groupBy(*READING_KEY, arrival_ts).agg(
        bool_or("in_main").alias("in_main"), bool_or(checked).alias("checked")
    )
    max_events = 3 * estimate_batch_count(rows)
    if max_events <= get_large_group_threshold(rows.sparkSession):
        # The sweep buffers several copies of each row, so shuffle size understates its memory use.
        arrivals = repartition_by_size(arrivals, *READING_KEY)
    events = (
        arrivals.select(*READING_KEY, arrival_ts, explode(sides).alias("side"))
        .filter(side.isNotNull())
        .withColumn(
            "time", unix_micros(arrival_ts) + side * to_micros(CONFIRMATION_WINDOW)
        )
    )
    running_df = with_running(
        events,
        READING_KEY,
        ["time", "side"],
        largest_group=max_events,
        remaining=RunningAggregate(F.sum, (side == 0).cast("int"), "after"),
        next_main=RunningAggregate(F.min, when(side == 0, arrival_ts), "after"),
    )
    confirmations = F.sum(-side * coalesce("remaining", lit(0)))
    return running_df.groupBy(*READING_KEY, arrival_ts).agg(
        bool_or(side == 0).alias("in_main"),
        bool_or(side != 0).alias("checked"),
        confirmations.alias("confirmations"),
        when(confirmations > 0, F.min("next_main")).alias("confirmed_at"),
        reading_date(),
    )


def stream_feed_confirmation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which of the second feed's deliveries the main feed confirms within a day."""
    table = Table(
        spark, out_dir or new_scratch_path(spark, "confirmations"), CONFIRMATIONS_LAYOUT
    )
    track_confirmations(Inputs(spark, data_dir).feed_streams([1, 2]), table)
    return table.read().filter("checked").drop("in_main", "checked", "reading_date")
