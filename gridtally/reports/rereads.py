"""Reports on manually entered requests to reread a meter over a time range.

A request expects a reading every 15 minutes from its start (its ticks), so each `offset` from the
quarter-hour defines a separate time grid. Requests are never exploded into ticks, so the cost of
a request does not depend on its duration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gridtally.functions.time import (
    QUARTER_HOUR,
    to_micros,
    parse_utc,
    period_index,
    period_offset,
)
from gridtally.functions.values import floor_div
from gridtally.operators import slots
from gridtally.operators.joins import lookup_join
from gridtally.plans.readings import is_usable
from gridtally.scratch import materialize
from gridtally.sources.inputs import Inputs

_GRID_KEY = ("meter_id", "offset")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse and deduplicate requests, adding a `status` and, if "ok", the expected tick count."""
    start = col("from_timestamp")
    end = col("to_timestamp")
    status = (
        when(start <= end, "ok").when(start > end, "reversed").otherwise("unreadable")
    )
    tick_count = (
        floor_div(unix_micros(end) - unix_micros(start), to_micros(QUARTER_HOUR)) + 1
    )
    return (
        requests.select(
            "request_id",
            "meter_id",
            parse_utc("from_text").alias("from_timestamp"),
            parse_utc("to_text").alias("to_timestamp"),
        )
        .distinct()
        .withColumns(
            {"status": status, "ticks_expected": when(start <= end, tick_count)}
        )
    )


def compute_request_coverage(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each parsed request with the number of its ticks that have a delivered value.

    Cumulative tick counts are computed once per meter; a request is the difference of two lookups.
    """
    parsed_requests = materialize(parse_requests(requests))
    signed_bounds = create_map(lit(-1), "first_slot", lit(1), "end_slot")
    endpoints = _get_requested_ranges(parsed_requests).select(
        "request_id", *_GRID_KEY, explode(signed_bounds).alias("sign", "slot")
    )
    totals = (
        slots.with_slots_before(
            endpoints, _get_delivered_ticks(deliveries), _GRID_KEY, "slot"
        )
        .groupBy("request_id")
        .agg(F.sum(col("sign") * col("slots_before")).alias("ticks_held"))
    )
    delivered_count = when(col("status") == "ok", coalesce("ticks_held", lit(0)))
    return lookup_join(parsed_requests, totals, ["request_id"]).withColumn(
        "ticks_held", delivered_count
    )


def find_missing_ranges(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each meter's maximal ranges of requested ticks that no feed has delivered."""
    ranges = _get_requested_ranges(parse_requests(requests))
    requested = slots.merge_ranges(
        ranges, _GRID_KEY, col("first_slot"), col("end_slot")
    )
    delivered = slots.find_occupied_ranges(
        _get_delivered_ticks(deliveries), _GRID_KEY, col("slot")
    )
    delivered = delivered.join(requested, list(_GRID_KEY), "left_semi")
    weighted_ranges = requested.withColumn("need", lit(1)).unionByName(
        delivered.withColumn("need", lit(-1))
    )
    missing = slots.sum_range_weights(weighted_ranges, _GRID_KEY, need="need").filter(
        col("need") > 0
    )

    first_slot = col("first_slot")
    end_slot = col("end_slot")
    offset = col("offset")
    return missing.select(
        "meter_id",
        timestamp_micros(first_slot * to_micros(QUARTER_HOUR) + offset).alias(
            "from_timestamp"
        ),
        timestamp_micros((end_slot - 1) * to_micros(QUARTER_HOUR) + offset).alias(
            "to_timestamp"
        ),
        (end_slot - first_slot).alias("ticks_missing"),
    )


def _get_requested_ranges(parsed_requests: DataFrame) -> DataFrame:
    first_slot = period_index("from_timestamp", QUARTER_HOUR)
    return parsed_requests.filter(
        (col("status") == "ok") & isnotnull("meter_id")
    ).select(
        "request_id",
        "meter_id",
        period_offset("from_timestamp", QUARTER_HOUR).alias("offset"),
        first_slot.alias("first_slot"),
        (first_slot + col("ticks_expected")).alias("end_slot"),
    )


def _get_delivered_ticks(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(is_usable() & isnotnull("reading_value")).select(
        "meter_id",
        period_offset("reading_timestamp", QUARTER_HOUR).alias("offset"),
        period_index("reading_timestamp", QUARTER_HOUR).alias("slot"),
    )


def reread_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many ticks of each reread request the feeds have already delivered."""
    inputs = Inputs(spark, data_dir)
    return compute_request_coverage(
        inputs.table("reread_requests"), inputs.deliveries()
    )


def reread_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the requests to the ranges that still need to be read from the meters."""
    inputs = Inputs(spark, data_dir)
    return find_missing_ranges(inputs.table("reread_requests"), inputs.deliveries())
