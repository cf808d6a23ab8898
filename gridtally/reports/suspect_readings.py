"""Data quality reports: stuck values, spikes, and readings unmatched or duplicated by enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from gridtally.functions.values import is_finite
from gridtally.operators.intervals import coverage_depth
from gridtally.operators.joins import interval_join, lookup_join
from gridtally.operators.ordered import find_equal_value_runs
from gridtally.operators.percentiles import with_median_deviation
from gridtally.operators.skew import SALT, salt_skewed_keys
from gridtally.plans.factors import FACTOR_KEY
from gridtally.plans.readings import READING_KEY, VALUE_TOLERANCE, get_current_values
from gridtally.plans.topology import END, INTERVAL_KEY, START
from gridtally.sources.inputs import Inputs


def find_stuck_runs(readings: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find each meter's runs of consecutive equal values, ignoring nulls and time gaps."""
    non_null_readings = readings.filter(isnotnull("reading_value")).select(
        *READING_KEY, "reading_value"
    )
    runs = find_equal_value_runs(
        non_null_readings,
        ["meter_id"],
        "reading_timestamp",
        "reading_value",
        min_rows=min_readings,
    )
    return runs.select(
        "meter_id",
        "run_start",
        "run_end",
        col("run_rows").alias("readings"),
        col("reading_value").alias("stuck_value"),
    )


def detect_spikes(
    readings: DataFrame, mad_threshold: float = 8.0, min_readings: int = 12
) -> DataFrame:
    """Find outliers per meter and hour of day using the median absolute deviation (MAD).

    A reading is an outlier if it is more than `mad_threshold` MADs from its group's median.
    """
    finite_readings = readings.filter(is_finite("reading_value"))
    readings_with_stats = with_median_deviation(
        finite_readings.select(*READING_KEY, "reading_hour", "reading_value"),
        keys=["meter_id", "reading_hour"],
        row_key=["reading_timestamp"],
        value="reading_value",
    )
    mad = col("median_deviation")
    is_outlier = col("deviation") - mad_threshold * mad > VALUE_TOLERANCE
    return readings_with_stats.filter(
        (col("row_count") >= min_readings) & (mad > 0) & is_outlier
    ).select(
        *READING_KEY,
        "reading_value",
        col("median").alias("typical_value"),
        mad.alias("typical_deviation"),
    )


def compute_enrichment_coverage(
    readings: DataFrame, factors: DataFrame, topology: DataFrame
) -> DataFrame:
    """Count readings per date with zero or multiple matching factors or intervals.

    Also reports the effect on sums. Both dimensions are pre-aggregated to counts, so the joins
    never duplicate a reading.
    """
    factor_counts = factors.groupBy(*FACTOR_KEY).agg(count("*").alias("factors"))
    intervals = topology.select(*INTERVAL_KEY).dropna().distinct()
    interval_counts = coverage_depth(intervals, ["meter_id"], START, END)
    readings, factor_counts, interval_counts = salt_skewed_keys(
        readings, [factor_counts, interval_counts], ["meter_id"], ["reading_timestamp"]
    )
    joined = lookup_join(readings, factor_counts, [*FACTOR_KEY, SALT])
    joined = interval_join(
        joined, interval_counts, ["meter_id", SALT], "reading_timestamp", START, END
    )
    fan_out = coalesce("factors", lit(1)) * coalesce("depth", lit(1))
    return joined.groupBy("reading_date").agg(
        count("*").alias("readings"),
        count_if(isnull("factors")).alias("no_factor"),
        count_if(col("factors") > 1).alias("many_factors"),
        count_if(isnull("depth")).alias("no_interval"),
        count_if(col("depth") > 1).alias("many_intervals"),
        F.sum(fan_out).alias("enriched_rows"),
        F.sum("reading_value").alias("current_sum"),
        F.sum(col("reading_value") * fan_out).alias("enriched_sum"),
    )


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that keep reporting the same value."""
    return find_stuck_runs(get_current_values(Inputs(spark, data_dir).deliveries()))


def reading_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are outliers for their meter and hour of day."""
    return detect_spikes(get_current_values(Inputs(spark, data_dir).deliveries()))


def enrichment_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current and enriched readings per day."""
    inputs = Inputs(spark, data_dir)
    factors = inputs.table("meter_voltage")
    topology = inputs.table("meter_topology")
    return compute_enrichment_coverage(
        get_current_values(inputs.deliveries()), factors, topology
    )
