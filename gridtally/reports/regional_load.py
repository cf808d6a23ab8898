"""Scaled consumption of each region: subtotals, peaks and the largest consumers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    max_by,
    struct,
    try_divide,
)

from gridtally.functions.time import QUARTER_HOUR, period_index, period_start, utc_date
from gridtally.operators.rollups import top_per_group
from gridtally.plans.enrichment import enrich, enrich_from_inputs, get_enriched_values
from gridtally.plans.factors import get_max_factors
from gridtally.plans.readings import get_current_readings, get_current_values
from gridtally.reports.topology import resolve_timeline_overlaps
from gridtally.scratch import materialize_lookup, materialize
from gridtally.sources.inputs import Inputs

CURRENT_VIEW = "current_readings"
ENRICHED_VIEW = "enriched_readings"

# Pre-aggregate per meter and day so that ROLLUP expands those sums instead of every reading.
_SUBTOTALS_SQL = f"""
    SELECT CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'region'
                ELSE 'all' END AS summary_level,
           region, month_start, reading_date,
           count(DISTINCT meter_id) AS meters,
           sum(scaled_sum) AS scaled_sum
    FROM (SELECT region, trunc(reading_date, 'month') AS month_start, reading_date, meter_id,
                 sum(reading_value_multiplier) AS scaled_sum
          FROM {ENRICHED_VIEW}
          GROUP BY region, reading_date, meter_id)
    GROUP BY ROLLUP (region, month_start, reading_date)
"""


def register_views(current: DataFrame, enriched: DataFrame) -> None:
    """Register the current and enriched readings as temp views for analysts to query in SQL."""
    current.createOrReplaceTempView(CURRENT_VIEW)
    enriched.createOrReplaceTempView(ENRICHED_VIEW)


def compute_calendar_subtotals(spark: SparkSession) -> DataFrame:
    """Roll up meter counts and scaled consumption by day, month, region and overall.

    Requires the enriched view created by `register_views`.
    """
    return spark.sql(_SUBTOTALS_SQL)


def compute_daily_peaks(enriched: DataFrame) -> DataFrame:
    """Compute the peak and mean quarter-hour load and the load factor per region and date.

    Ties for the peak resolve to the earliest quarter-hour.
    """
    loads = _sum_region_loads(_get_slot_values(enriched))
    loads = loads.withColumn(
        "reading_date", utc_date(period_start("slot", QUARTER_HOUR))
    )
    peaks = _find_peaks(
        loads, ["region", "reading_date"], avg("load").alias("mean_load")
    )
    return peaks.select(
        "region",
        "reading_date",
        period_start("slot", QUARTER_HOUR).alias("peak_start"),
        "peak_load",
        "mean_load",
        try_divide("mean_load", "peak_load").alias("load_factor"),
    )


def compute_peak_shares(enriched: DataFrame) -> DataFrame:
    """Compute each meter's load and share of the total in its region's peak quarter-hour."""
    slot_values = materialize(_get_slot_values(enriched))
    peaks = materialize_lookup(_find_peaks(_sum_region_loads(slot_values), ["region"]))
    return (
        slot_values.join(peaks, ["region", "slot"])
        .groupBy(
            "region",
            "meter_id",
            period_start("slot", QUARTER_HOUR).alias("peak_start"),
            "peak_load",
        )
        .agg(F.sum("value").alias("meter_load"))
        .withColumn("peak_share", try_divide("meter_load", "peak_load"))
    )


def rank_top_meters(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the top meters by scaled consumption per date and region, breaking ties by lowest ID."""
    keys = ["reading_date", "region"]
    totals = (
        enriched.filter(isnotnull("reading_value_multiplier"))
        .groupBy(*keys, "meter_id")
        .agg(F.round(F.sum("reading_value_multiplier"), 2).alias("scaled_sum"))
    )
    ranked = top_per_group(
        totals, keys, [desc("scaled_sum"), "meter_id"], limit, "rank_no"
    )
    return ranked.select(*keys, "rank_no", "meter_id", "scaled_sum")


def compute_settled_totals(
    readings: DataFrame, factors: DataFrame, topology: DataFrame
) -> DataFrame:
    """Sum consumption per date and region, counting each reading exactly once.

    Duplicate factors resolve to the maximum, and overlapping intervals to the latest update.
    """
    enriched = enrich(
        readings,
        get_max_factors(factors),
        materialize(resolve_timeline_overlaps(topology)),
    )
    return enriched.groupBy("reading_date", "region").agg(
        count("*").alias("readings"),
        count_if(isnull("voltage_multiplier")).alias("readings_without_factor"),
        F.sum("reading_value").alias("raw_sum"),
        F.sum("reading_value_multiplier").alias("scaled_sum"),
    )


def _get_slot_values(enriched: DataFrame) -> DataFrame:
    scaled_value = col("reading_value_multiplier")
    slot = period_index("reading_timestamp", QUARTER_HOUR)
    valid_readings = enriched.filter(isnotnull("region") & scaled_value.isNotNull())
    return valid_readings.select(
        "region", slot.alias("slot"), "meter_id", scaled_value.alias("value")
    )


def _sum_region_loads(slot_values: DataFrame) -> DataFrame:
    return slot_values.groupBy("region", "slot").agg(
        F.round(F.sum("value"), 2).alias("load")
    )


def _find_peaks(
    loads: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    earliest_peak_slot = max_by("slot", struct("load", -col("slot")))
    return loads.groupBy(*keys).agg(
        earliest_peak_slot.alias("slot"), F.max("load").alias("peak_load"), *extra_aggs
    )


def region_calendar_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumption by region, month and day with subtotals, using temp views."""
    inputs = Inputs(spark, data_dir)
    current = get_current_readings(inputs.deliveries())
    register_views(current, enrich_from_inputs(current, inputs))
    return compute_calendar_subtotals(spark)


def regional_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's peak quarter-hour and load factor for every day."""
    return compute_daily_peaks(get_enriched_values(Inputs(spark, data_dir)))


def coincident_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's share of its region's peak, the basis of capacity charges."""
    return compute_peak_shares(get_enriched_values(Inputs(spark, data_dir)))


def top_meters_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest consumers per region and day."""
    return rank_top_meters(get_enriched_values(Inputs(spark, data_dir)))


def settled_regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily regional totals without double counting from duplicate factors or overlaps."""
    inputs = Inputs(spark, data_dir)
    factors = inputs.table("meter_voltage")
    topology = inputs.table("meter_topology")
    return compute_settled_totals(
        get_current_values(inputs.deliveries()), factors, topology
    )
