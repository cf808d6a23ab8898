"""Ingestion tables: the raw archive, accepted rows and quarantined rows."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gridtally.filesystem import FileSystemPath, JsonCheckpoint
from gridtally.functions.time import utc, utc_date
from gridtally.functions.values import all_not_null
from gridtally.operators.joins import salted_lookup_join
from gridtally.operators.sets import except_distinct, union_all
from gridtally.plans.readings import CHANNELS, READING_KEY, is_plausible, reading_date
from gridtally.scratch import materialize, new_scratch_path
from gridtally.session import run_concurrently
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.schemas import FEEDS
from gridtally.sources.tables import Dates, Table


class Archive:
    """Raw archive of delivered rows with `feed` and `loaded_at`, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = Table(
            spark, f"{path}/rows", Layout("arrival_date", file_bytes=None)
        )
        self._set_aside = FileSystemPath(spark, f"{path}/without_arrival")
        self._unfinished_load = JsonCheckpoint(spark, f"{path}/unfinished_load")

    def load(
        self, feeds: Mapping[int, DataFrame], loaded_at: datetime | None = None
    ) -> None:
        """Incrementally append the rows that arrived after each feed's high-water mark.

        `loaded_at` defaults to the current time. Rows with a null arrival time cannot be loaded
        incrementally, so they overwrite a separate table for their feed.
        """
        arrival = col("arrival_timestamp")
        deliveries = union_all(
            df.withColumn("feed", lit(feed)) for feed, df in feeds.items()
        )
        # An interrupted load may have appended only some of its files, leaving the high-water marks
        # too high. In that case, resume from the marks checkpointed at the start of that load.
        checkpoint = self._unfinished_load.read()
        watermarks = (
            self._high_water_marks(set(feeds))
            if checkpoint is None
            else dict(checkpoint)
        )
        is_new = arrival.isNotNull()
        for feed, watermark in watermarks.items():
            is_new &= (col("feed") != feed) | (
                arrival > timestamp_micros(lit(watermark))
            )
        new_df = deliveries.filter(is_new)
        if checkpoint is not None and self.rows.exists():
            new_df = new_df.exceptAll(
                self.rows.read().filter(is_new).select(*new_df.columns)
            )

        load_time = lit(loaded_at) if loaded_at else current_timestamp()
        new_df = new_df.withColumns(
            {"loaded_at": load_time, "arrival_date": utc_date(arrival)}
        )
        null_arrival_df = deliveries.filter(arrival.isNull())
        self._unfinished_load.write(list(watermarks.items()))
        run_concurrently(
            self.rows.spark,
            lambda: self.rows.append(new_df),
            *[
                partial(self._replace_set_aside, feed, null_arrival_df)
                for feed in feeds
            ],
        )
        self._unfinished_load.write(None)

    def without_arrival(self) -> DataFrame:
        """Return the rows with a null arrival time, across all feeds loaded so far."""
        return union_all(
            self._set_aside_table(feed).read() for feed in self._set_aside.listing()
        )

    def _replace_set_aside(self, feed: int, null_arrival_df: DataFrame) -> None:
        feed_df = null_arrival_df.filter(col("feed") == feed)
        self._set_aside_table(feed).overwrite(feed_df.hint("rebalance"))

    def _set_aside_table(self, feed: int | str) -> Table:
        return Table(
            self.rows.spark, f"{self._set_aside.path}/{feed}", Layout(file_bytes=None)
        )

    def _high_water_marks(self, feeds: set[int]) -> dict[int, int]:
        """Return each feed's latest archived arrival time, in microseconds.

        The latest partition usually covers every feed; otherwise, fall back to a full scan.
        """

        def get_max_arrivals(dates: Dates | None) -> dict[int, int]:
            by_feed = self.rows.read(dates).groupBy("feed")
            return dict(by_feed.agg(unix_micros(F.max("arrival_timestamp"))).collect())

        if not self.rows.dates():
            return {}
        watermarks = get_max_arrivals([max(self.rows.dates())])
        return watermarks if feeds <= watermarks.keys() else get_max_arrivals(None)


def with_failure_reason(deliveries: DataFrame, topology: DataFrame) -> DataFrame:
    """Add `reason`: the first validation rule that a delivery fails, or null if it is valid.

    A null value or type is not a failure in itself, because it represents a partial update.
    """
    # There are usually few unknown meters, so joining to them avoids shuffling the deliveries.
    unknown_meters = except_distinct(
        deliveries.select("meter_id"), topology.select("meter_id")
    )
    unknown_meters = materialize(unknown_meters).withColumn("unknown", lit(True))
    rules = {
        "null_key": ~all_not_null(*READING_KEY),
        "null_arrival": isnull("arrival_timestamp"),
        "future_reading": col("reading_timestamp") > col("arrival_timestamp"),
        "unknown_type": ~col("reading_type").isin(*CHANNELS),
        "out_of_range": ~is_plausible(),
        "unknown_meter": col("unknown"),
    }
    reason = coalesce(*[when(is_violated, name) for name, is_violated in rules.items()])
    joined_df = salted_lookup_join(deliveries, unknown_meters, ["meter_id"])
    return joined_df.select(*deliveries.columns, reason.alias("reason"))


def feed_append_resume(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = utc(2024, 3, 2),
    second_load: datetime = utc(2024, 3, 13),
) -> DataFrame:
    """Archive arrivals up to `first_load`, append the rest, and summarize the archive."""
    feeds = Inputs(spark, data_dir).feeds()
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    in_first_load = col("arrival_timestamp") <= first_load
    archive.load(
        {feed: df.filter(in_first_load) for feed, df in feeds.items()}, first_load
    )
    archive.load(feeds, second_load)
    return (
        archive.rows.read()
        .groupBy("feed", "loaded_at", reading_date())
        .agg(
            count("*").alias("row_count"),
            F.sum("reading_value").alias("value_sum"),
            F.max("arrival_timestamp").alias("latest_arrival"),
        )
    )


def feed_validation_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid deliveries, and quarantine and return invalid ones with their failure reason."""
    inputs = Inputs(spark, data_dir)
    for name in FEEDS.values():
        inputs.check_schema(name)
    validated_df = with_failure_reason(
        inputs.deliveries(), inputs.table("meter_topology")
    )

    out_dir = out_dir or new_scratch_path(spark, "validation")
    accepted = Table(spark, f"{out_dir}/accepted", Layout(file_bytes=None))
    quarantine = Table(spark, f"{out_dir}/quarantine", Layout(file_bytes=None))
    run_concurrently(
        spark,
        lambda: accepted.overwrite(
            validated_df.filter(isnull("reason")).drop("reason")
        ),
        lambda: quarantine.overwrite(
            validated_df.filter(isnotnull("reason")).hint("rebalance")
        ),
    )
    return quarantine.read()
