"""Feed reports: delivery progress, arrival latency and cross-feed reconciliation."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from gridtally.functions.time import DAY, SECOND, to_micros, add_duration, utc, utc_date
from gridtally.functions.values import all_not_null, floor_div, latest_value
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.operators.percentiles import percentiles_from_histogram, value_counts
from gridtally.operators.sets import except_distinct, union_all
from gridtally.plans.readings import READING_KEY, estimate_batch_count, reading_date
from gridtally.sources.inputs import Inputs
from gridtally.sources.schemas import DELIVERY_COLUMNS, FEEDS

# Each feed sends one batch every BATCH_SPAN, starting at FEED_ORIGIN.
BATCH_SPAN = timedelta(hours=12)
FEED_ORIGIN = utc(2024, 1, 1)


def get_high_water_marks(
    feeds: Mapping[int, DataFrame], origin: datetime = FEED_ORIGIN
) -> DataFrame:
    """Return counts and high-water marks per feed. An empty feed's marks default to `origin`.

    `trusted_high_water` ignores readings timestamped after their arrival, so that a meter clock
    running ahead cannot advance it.
    """
    reading_ts = col("reading_timestamp")
    arrival_ts = col("arrival_timestamp")
    trusted_mark = coalesce(
        F.max(when(reading_ts <= arrival_ts, reading_ts)), lit(origin)
    )
    agg_exprs = [
        count("*").alias("row_count"),
        count_distinct("meter_id").alias("meter_count"),
        coalesce(F.max(reading_ts), lit(origin)).alias("high_water"),
        trusted_mark.alias("trusted_high_water"),
        add_duration(trusted_mark, BATCH_SPAN).alias("next_batch_end"),
        F.max(arrival_ts).alias("latest_arrival"),
    ]
    return union_all(
        df.agg(lit(feed).alias("feed"), *agg_exprs) for feed, df in feeds.items()
    )


def build_tick_inventory(deliveries: DataFrame) -> DataFrame:
    """Count rows per feed, batch and reading timestamp, flagging redelivered timestamps."""
    timestamp_cols = ["arrival_timestamp", "reading_timestamp"]
    valid_deliveries = deliveries.filter(all_not_null(*timestamp_cols))
    tick_counts = with_running(
        valid_deliveries.groupBy("feed", *timestamp_cols).agg(
            count("*").alias("row_count")
        ),
        ["feed", "reading_timestamp"],
        ["arrival_timestamp"],
        largest_group=estimate_batch_count(deliveries),
        earlier=RunningAggregate(F.sum, "row_count", "before"),
    )
    return tick_counts.withColumn("sent_before", isnotnull("earlier")).drop("earlier")


def get_latest_rows(feeds: Mapping[int, DataFrame], limit: int = 10) -> DataFrame:
    """Return each feed's latest `limit` rows, numbered from 1. Each task keeps only that many."""
    sort_order = [
        *map(desc_nulls_last, ("arrival_timestamp", "reading_timestamp")),
        *map(asc_nulls_last, ("meter_id", "reading_value", "reading_type")),
    ]
    latest_deliveries = union_all(
        df.orderBy(*sort_order).limit(limit).withColumn("feed", lit(feed))
        for feed, df in feeds.items()
    )
    row_number = F.row_number().over(Window.partitionBy("feed").orderBy(*sort_order))
    return latest_deliveries.select(
        "feed", row_number.alias("row_no"), *DELIVERY_COLUMNS
    )


def reconcile_feeds(
    deliveries: DataFrame, feeds: Sequence[int] = tuple(FEEDS)
) -> DataFrame:
    """Compare each pair of feeds per date, using their latest value for each reading and type.

    A single aggregation pivots the values into one column per feed, avoiding pairwise joins.
    """

    def get_latest_feed_value(feed: int) -> Column:
        value = when(col("feed") == feed, col("reading_value"))
        return latest_value(value, "arrival_timestamp").alias(f"value_{feed}")

    def compare_feeds(feed_a: int, feed_b: int) -> Column:
        value_a = col(f"value_{feed_a}")
        value_b = col(f"value_{feed_b}")
        return struct(
            lit(feed_a).alias("feed_a"),
            lit(feed_b).alias("feed_b"),
            "reading_date",
            count_if(value_a.isNotNull() & value_b.isNull()).alias("only_a"),
            count_if(value_a.isNull() & value_b.isNotNull()).alias("only_b"),
            count_if(value_a == value_b).alias("agreeing"),
            count_if(value_a != value_b).alias("differing"),
            F.max(F.abs(value_a - value_b)).alias("max_difference"),
        )

    return (
        deliveries.filter(all_not_null(*DELIVERY_COLUMNS))
        .groupBy(*READING_KEY, "reading_type")
        .agg(*map(get_latest_feed_value, feeds))
        .select("*", reading_date())
        .groupBy("reading_date")
        .agg(
            array(*[compare_feeds(*pair) for pair in combinations(feeds, 2)]).alias(
                "pairs"
            )
        )
        .select(inline("pairs"))
        .filter(greatest("only_a", "only_b", "agreeing", "differing") > 0)
    )


def compute_lateness_profile(deliveries: DataFrame) -> DataFrame:
    """Compute row counts and exact delay percentiles (whole seconds) per feed and arrival date."""
    keys = ["feed", "arrival_date"]
    percentiles = (50, 95, 99)
    delay_micros = unix_micros("arrival_timestamp") - unix_micros("reading_timestamp")
    delays = deliveries.filter(
        all_not_null("reading_timestamp", "arrival_timestamp")
    ).select(
        "feed",
        utc_date("arrival_timestamp").alias("arrival_date"),
        floor_div(delay_micros, to_micros(SECOND)).alias("delay"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    profile = percentiles_from_histogram(
        value_counts(delays, keys, "delay"),
        keys,
        "delay",
        percentiles,
        count_rows_where(col("delay") < 0).alias("early_rows"),
        count_rows_where(col("delay") > DAY // SECOND).alias("late_rows"),
        F.max("delay").alias("max_delay"),
    )
    delay_cols = [
        col("percentiles")[i].alias(f"p{p}_delay") for i, p in enumerate(percentiles)
    ]
    return profile.select(
        *keys, "row_count", "early_rows", "late_rows", *delay_cols, "max_delay"
    )


def feed_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's size, high-water marks and next batch end time."""
    return get_high_water_marks(Inputs(spark, data_dir).feeds())


def batch_tick_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's reading timestamps and flag those its feed had already sent."""
    return build_tick_inventory(Inputs(spark, data_dir).deliveries())


def feed_exclusive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distinct rows that are in the second feed but not in the main feed."""
    inputs = Inputs(spark, data_dir)
    return except_distinct(inputs.table(FEEDS[2]), inputs.table(FEEDS[1]))


def newest_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten latest rows of each feed to spot-check a load."""
    return get_latest_rows(Inputs(spark, data_dir).feeds())


def cross_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of matching, conflicting and unmatched readings per pair of feeds."""
    return reconcile_feeds(Inputs(spark, data_dir).deliveries())


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delay statistics for each feed."""
    return compute_lateness_profile(Inputs(spark, data_dir).deliveries())
