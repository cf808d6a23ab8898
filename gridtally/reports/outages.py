"""Outage detection: periods in which a large share of a region's meters stopped reporting.

All computation uses ranges of quarter-hour slots instead of a dense meter-by-slot grid. A meter
with a bad timestamp from 2001 appears to be in service for decades but adds only a few rows.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
)

from gridtally.functions.time import (
    QUARTER_HOUR,
    ceil_period_index,
    period_index,
    period_start,
)
from gridtally.operators import slots
from gridtally.operators.joins import overlap_join
from gridtally.plans.readings import is_usable
from gridtally.plans.topology import END, START
from gridtally.scratch import materialize_lookup, materialize
from gridtally.sources.inputs import Inputs


def detect_outages(
    deliveries: DataFrame,
    topology: DataFrame,
    min_silent: int = 2,
    min_share: Fraction = Fraction(1, 3),
) -> DataFrame:
    """Return one row per region and outage event, a maximal run of quarter-hour outage slots.

    A meter is in service from its first to its last slot with a delivery. A slot is an outage if
    at least `min_silent`, and at least `min_share`, of the region's in-service meters have none.
    """
    meter_states = materialize(_get_meter_states(deliveries, topology))
    silent_count = col("silent")
    is_outage = (silent_count >= min_silent) & (
        silent_count * min_share.denominator >= col("members") * min_share.numerator
    )
    window = Window.partitionBy("region").orderBy("first_slot")
    timeline = materialize_lookup(
        slots.sum_range_weights(
            meter_states, ["region"], members=lit(1), silent="silent"
        )
        .withColumns(
            {
                "dark": is_outage,
                "opens": is_outage & ~lag(is_outage, 1, False).over(window),
            }
        )
        .withColumn("event", count_if("opens").over(window))
    )
    events = (
        timeline.filter("dark")
        .groupBy("region", "event")
        .agg(
            period_start(F.min("first_slot"), QUARTER_HOUR).alias("event_start"),
            period_start(F.max("end_slot"), QUARTER_HOUR).alias("event_end"),
            F.max("silent").alias("peak_silent"),
        )
    )
    affected_counts = _count_affected_meters(
        meter_states.filter(silent_count == 1), timeline
    )
    return events.join(affected_counts, ["region", "event"]).drop("event")


def _get_meter_states(deliveries: DataFrame, topology: DataFrame) -> DataFrame:
    """Return in-service ranges per meter and region; `silent` is 1 for reporting gaps, else 0."""
    slot = period_index("reading_timestamp", QUARTER_HOUR)
    reporting_ranges = materialize(
        slots.find_occupied_ranges(deliveries.filter(is_usable()), ["meter_id"], slot)
    )
    service_ranges = reporting_ranges.withColumn("silent", lit(0)).unionByName(
        slots.find_range_gaps(reporting_ranges, ["meter_id"]).withColumn(
            "silent", lit(1)
        )
    )
    membership_ranges = slots.merge_ranges(
        topology.dropna(subset=["meter_id", "region"]),
        ["meter_id", "region"],
        ceil_period_index(START, QUARTER_HOUR),
        ceil_period_index(END, QUARTER_HOUR),
    )
    return overlap_join(
        service_ranges,
        materialize(membership_ranges),
        ["meter_id"],
        "first_slot",
        "end_slot",
    )


def _count_affected_meters(reporting_gaps: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count distinct meters per event by mapping each gap to the range of event IDs it overlaps."""
    event_id = col("event")
    first_event_lookup = timeline.select(
        "region",
        "first_slot",
        (event_id + (~col("dark")).cast("int")).alias("first_event"),
    )
    last_event_lookup = timeline.select(
        "region",
        col("first_slot").alias("end_slot"),
        (event_id - col("opens").cast("int")).alias("last_event"),
    )
    return (
        reporting_gaps.join(first_event_lookup, ["region", "first_slot"])
        .join(last_event_lookup, ["region", "end_slot"])
        .filter(col("first_event") <= col("last_event"))
        .withColumn("event", explode(sequence("first_event", "last_event")))
        .groupBy("region", "event")
        .agg(count_distinct("meter_id").alias("meters_affected"))
    )


def regional_outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a third or more of a region's meters were not reporting."""
    inputs = Inputs(spark, data_dir)
    return detect_outages(inputs.deliveries(), inputs.table("meter_topology"))
