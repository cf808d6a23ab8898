"""Sessionize each meter's readings into periods of continuous reporting.

Spark's session windows require a watermark, beyond which a late row can no longer merge two
sessions. Sessions are therefore stored in a table, and each batch is merged into it.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gridtally.functions.time import period_index, add_duration, utc_date
from gridtally.functions.values import ColumnOrName, all_not_null
from gridtally.plans.readings import READING_KEY
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.tables import Table
from gridtally.streaming.runner import Streams, upsert_streams

SESSIONS_LAYOUT = Layout("reading_date", ("meter_id",))

# A gap longer than this ends a reporting session.
SESSION_GAP = timedelta(minutes=30)


def track_sessions(feeds: Streams, table: Table) -> None:
    """Upsert each meter's sessions, split at midnight so a batch rewrites only its own dates."""
    keys = ["meter_id", "reading_date"]

    def merge(partial_sessions: DataFrame) -> DataFrame:
        # Partial sessions starting in the same `SESSION_GAP` bucket belong to the same session.
        # Pre-aggregating them limits the window to 48 rows per meter and date.
        period = period_index("session_start", SESSION_GAP).alias("period")
        return merge_sessions(
            _aggregate_sessions(partial_sessions, [*keys, period]), keys
        )

    def prepare(deliveries: DataFrame) -> DataFrame:
        reading_ts = col("reading_timestamp")
        return deliveries.filter(all_not_null(*READING_KEY)).select(
            "meter_id",
            utc_date(reading_ts).alias("reading_date"),
            reading_ts.alias("session_start"),
            reading_ts.alias("session_end"),
            lit(1).alias("deliveries"),
        )

    upsert_streams(feeds, table, keys, prepare, merge, idempotent=False)


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = partial_sessions.withColumn(
        "opens", col("session_start") > add_duration(prev_max_end, SESSION_GAP)
    )
    df = df.withColumn("session", count_if("opens").over(window))
    return _aggregate_sessions(df, [*keys, "session"]).drop("session")


def _aggregate_sessions(
    partial_sessions: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    return partial_sessions.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("deliveries").alias("deliveries"),
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each meter's continuous reporting sessions. A late row can merge two sessions."""
    table = Table(
        spark, out_dir or new_scratch_path(spark, "sessions"), SESSIONS_LAYOUT
    )
    track_sessions(Inputs(spark, data_dir).feed_streams(), table)
    return merge_sessions(table.read())
