"""Enrich each reading with its daily factor and its meter's region as of the reading time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct

from gridtally.functions.draws import hash_fraction
from gridtally.functions.time import date_literal, start_of_day, is_in_dates, utc_date
from gridtally.operators.joins import interval_join, lookup_join
from gridtally.operators.parcels import (
    BUCKET,
    colocate_with_buckets,
    get_bucket_count,
    in_buckets,
)
from gridtally.operators.skew import (
    SALT,
    fits_broadcast,
    salt_skewed_keys,
    materialize_skew_sample,
)
from gridtally.operators.upsert import drop_merge_metadata
from gridtally.plans.factors import FACTOR_KEY
from gridtally.plans.readings import READING_KEY, get_current_values, merge_deliveries
from gridtally.plans.topology import END, START, deduplicate_intervals
from gridtally.scratch import (
    materialize,
    estimate_scan_bytes,
    new_scratch_path,
    scratch_scope,
)
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout, Preview
from gridtally.sources.tables import Table, collect_distinct_dates

ENRICHED_LAYOUT = Layout(
    "reading_date",
    (("reading_hour", "reading_timestamp"), "meter_id", "region"),
    in_parts=True,
    generated=(
        ("reading_value_multiplier", "reading_value * voltage_multiplier"),
        ("reading_value_3", "reading_value * 3"),
    ),
)

# A preview samples this fraction of the readings, or this many bytes' worth if that is larger.
_PREVIEW_SHARE, _PREVIEW_BYTES = 0.002, 2**19
_PREVIEW_SEED = 3


def enrich(
    readings: DataFrame,
    factors: DataFrame,
    intervals: DataFrame,
    dates: Collection[date] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add the factor, the scaled and tripled values, and the interval attributes to each reading.

    A reading appears once per combination of matching factor rows and covering intervals.
    Readings with no match in a dimension are kept, with nulls in its columns.

    When the dimensions are too large to broadcast, hot meters are salted and the intervals are
    exploded by reading date. Both joins then use meter, date and salt as keys, so the readings are
    shuffled only once. A single narrow scan finds the hot meters and, if not provided, the `dates`.

    `packed` makes that shuffle several times smaller for large inputs. It blocks predicate
    pushdown and column pruning, so it is best used when the entire result is consumed.
    """
    factors = factors.select(*FACTOR_KEY, "voltage_multiplier")
    intervals = intervals.drop("starting_date", "ending_date")
    join_by_date = not fits_broadcast(intervals)
    keys = ["meter_id"]
    row_key = ["reading_timestamp"]
    skew_sample = None
    if join_by_date and dates is None:
        skew_sample = materialize_skew_sample(readings, keys, row_key, "reading_date")
        dates = collect_distinct_dates(skew_sample, "reading_date")
    if dates is not None:
        factors = factors.filter(is_in_dates("reading_date", dates))

    readings, factors, intervals = salt_skewed_keys(
        readings, [factors, intervals], keys, row_key, skew_sample
    )
    factor_keys = [*FACTOR_KEY, SALT]
    interval_keys = ["meter_id", SALT]
    if join_by_date:
        # Force a sort-merge join, because Spark's size estimate does not account for the explode.
        intervals = explode_covered_dates(intervals, dates).hint("merge")
        interval_keys = factor_keys
    if packed and (join_by_date or not fits_broadcast(factors)):
        if buckets := get_bucket_count(readings):
            readings = in_buckets(readings, factor_keys, buckets)
            factors = colocate_with_buckets(factors, readings, factor_keys, buckets)
            if join_by_date:
                intervals = colocate_with_buckets(
                    intervals, readings, factor_keys, buckets
                )
                interval_keys = [*interval_keys, BUCKET]
            factor_keys = [*factor_keys, BUCKET]

    joined_df = lookup_join(readings, factors, factor_keys)
    scaled_df = joined_df.withColumns(ENRICHED_LAYOUT.generated_columns)
    result_df = interval_join(
        scaled_df, intervals, interval_keys, "reading_timestamp", START, END
    )
    return result_df.drop(SALT, BUCKET)


def preview_enriched(
    stored: DataFrame, factors: DataFrame, intervals: DataFrame, dates: Collection[date]
) -> Preview:
    """Return an enriched sample of the stored readings and an estimate of the full output size."""
    size = estimate_scan_bytes(stored)
    fraction = max(_PREVIEW_SHARE, _PREVIEW_BYTES / size)
    sample_df = stored.filter(hash_fraction(_PREVIEW_SEED, *READING_KEY) < fraction)
    sample_df = materialize(sample_df.hint("rebalance"))
    enriched = materialize(
        enrich(sample_df, factors, intervals, dates).hint("rebalance")
    )
    # Samples compress worse than full tables, so extrapolate only from the ratio of their sizes.
    return Preview(
        enriched, size * estimate_scan_bytes(enriched) // estimate_scan_bytes(sample_df)
    )


def explode_covered_dates(intervals: DataFrame, dates: Collection[date]) -> DataFrame:
    """Explode each interval into one row per `reading_date` in `dates` that it overlaps."""
    covered = F.filter(
        array(*map(date_literal, sorted(dates))).cast("array<date>"),
        lambda day: (utc_date(START) <= day) & (start_of_day(day) < col(END)),
    )
    return intervals.filter(col(START) < col(END)).withColumn(
        "reading_date", explode(covered)
    )


def with_latest_region(
    rows: DataFrame, topology: DataFrame, timestamp_col: str
) -> DataFrame:
    """Deduplicate the rows and add `region` from the most recently updated covering interval."""
    salted_df, intervals = salt_skewed_keys(
        rows, [deduplicate_intervals(topology)], ["meter_id"]
    )
    joined_df = interval_join(
        salted_df, intervals, ["meter_id", SALT], timestamp_col, START, END
    )
    latest_region = F.max(struct("update_timestamp", "region"))["region"]
    return joined_df.groupBy(*rows.columns).agg(latest_region.alias("region"))


def enrich_from_inputs(
    readings: DataFrame, inputs: Inputs, packed: bool = False
) -> DataFrame:
    """Enrich readings with the factors and current topology from the input tables."""
    intervals = deduplicate_intervals(inputs.table("meter_topology"))
    return enrich(readings, inputs.table("meter_voltage"), intervals, packed=packed)


def get_enriched_values(inputs: Inputs) -> DataFrame:
    """Compute enriched readings directly from the input tables, without type or channel columns."""
    return enrich_from_inputs(get_current_values(inputs.deliveries()), inputs)


def enriched_readings_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each current reading with its factor, scaled values and region."""
    inputs = Inputs(spark, data_dir)
    table = Table(
        spark, out_dir or new_scratch_path(spark, "enriched"), ENRICHED_LAYOUT
    )
    readings = drop_merge_metadata(merge_deliveries(inputs.deliveries()))
    with scratch_scope(spark):
        if get_bucket_count(readings):
            # Materialize so that skew detection does not recompute the entire packed merge.
            readings = materialize(readings, table.codec)
        table.overwrite(enrich_from_inputs(readings, inputs, packed=True))
    return table.read()
