"""Audits and statistics for the current topology."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from gridtally.functions.time import (
    DAY,
    HOUR,
    to_micros,
    ceil_period_index,
    utc,
    utc_date,
)
from gridtally.functions.values import all_not_null, is_distinct_from
from gridtally.operators import slots
from gridtally.operators.intervals import flatten_intervals
from gridtally.operators.joins import lookup_join
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.operators.reshape import explode_periods
from gridtally.plans.topology import (
    END,
    INTERVAL_KEY,
    START,
    deduplicate_intervals,
    get_registered_meters,
)
from gridtally.sources.inputs import Inputs


def find_interval_issues(topology: DataFrame) -> DataFrame:
    """Validate intervals, returning one row per distinct interval key and `issue`.

    For an overlap or a gap, `reach` is the latest end among the meter's earlier intervals.
    """
    start = col(START)
    end = col(END)
    max_prior_end = col("reach")
    has_complete_key = all_not_null(*INTERVAL_KEY)
    intervals = topology.groupBy(*INTERVAL_KEY).count()

    checks = {
        "null_key": ~has_complete_key,
        "repeated": has_complete_key & (col("count") > 1),
        "empty": has_complete_key & (start == end),
        "inverted": has_complete_key & (start > end),
    }
    failed_checks = array_compact(
        array(*[when(check, issue) for issue, check in checks.items()])
    )
    row_issues = intervals.select(*INTERVAL_KEY, explode(failed_checks).alias("issue"))

    valid_intervals = intervals.filter(has_complete_key & (start < end))
    with_prior_end = with_running(
        valid_intervals,
        ["meter_id"],
        [START, END],
        reach=RunningAggregate(F.max, END, "before"),
    )
    issue_type = when(start < max_prior_end, "overlap").otherwise("gap")
    sequence_issues = with_prior_end.filter(start != max_prior_end).select(
        *INTERVAL_KEY, issue_type.alias("issue"), max_prior_end
    )
    return row_issues.unionByName(sequence_issues, allowMissingColumns=True)


def resolve_timeline_overlaps(topology: DataFrame) -> DataFrame:
    """Build a non-overlapping timeline per meter, resolving overlaps to the latest update."""
    intervals = topology.filter(isnotnull("meter_id"))
    return flatten_intervals(
        intervals, ["meter_id"], START, END, "region", "update_timestamp"
    )


def count_region_transfers(topology: DataFrame) -> DataFrame:
    """Count transfers and distinct meters per month, source region and destination region."""
    intervals = deduplicate_intervals(topology).filter(col(START) < col(END))

    def count_by_bound(bound: str, prefix: str) -> DataFrame:
        keys = [
            "meter_id",
            col(bound).alias("instant"),
            col("region").alias(f"{prefix}_region"),
        ]
        return intervals.groupBy(*keys).agg(count("*").alias(f"{prefix}_intervals"))

    # Pre-aggregate per region before the join; multiplying the counts gives the number of pairs.
    month = trunc(utc_date("instant"), "month").alias("month_start")
    return (
        count_by_bound(END, "from")
        .join(count_by_bound(START, "to"), ["meter_id", "instant"])
        .filter(is_distinct_from("from_region", "to_region"))
        .groupBy(month, "from_region", "to_region")
        .agg(
            F.sum(col("from_intervals") * col("to_intervals")).alias("transfers"),
            count_distinct("meter_id").alias("meters"),
        )
    )


def count_daily_meters(
    topology: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct meters per region at midnight on each date in the inclusive date range."""
    membership_ranges = slots.merge_ranges(
        topology.filter(all_not_null(*INTERVAL_KEY)),
        ["meter_id", "region"],
        greatest(ceil_period_index(START, DAY), unix_date(lit(start_date))),
        least(ceil_period_index(END, DAY), unix_date(lit(end_date)) + 1),
    )
    counts = slots.sum_range_weights(
        membership_ranges, ["region"], meters=lit(1)
    ).filter(col("meters") > 0)
    daily_counts = counts.withColumn(
        "day", explode(sequence("first_slot", col("end_slot") - 1))
    )
    calendar_date = date_from_unix_date(col("day").cast("int"))
    return daily_counts.select(calendar_date.alias("calendar_date"), "region", "meters")


def compute_period_coverage(
    topology: DataFrame,
    start_time: datetime,
    end_time: datetime,
    period_length: timedelta,
) -> DataFrame:
    """Count intervals, and the hours covered by at least one of them, per meter and period."""
    keys = ["meter_id", "period_start"]

    def explode_by_period(df: DataFrame) -> DataFrame:
        return explode_periods(
            df, ("period_start", "period_end"), start_time, end_time, period_length
        )

    def overlap_micros(*start_cols: str) -> Column:
        return unix_micros(least(END, "period_end")) - unix_micros(
            greatest(*start_cols)
        )

    intervals = topology.select(*INTERVAL_KEY).dropna().distinct()
    period_intervals = explode_by_period(intervals).filter(
        overlap_micros(START, "period_start") > 0
    )
    # To avoid double counting, each interval adds only the time after all earlier intervals end.
    with_prior_end = with_running(
        period_intervals,
        keys,
        [START, END],
        reach=RunningAggregate(F.max, END, "before"),
    )
    added_micros = greatest(overlap_micros(START, "period_start", "reach"), lit(0))
    coverage = with_prior_end.groupBy(*keys).agg(
        count("*").alias("interval_count"),
        (F.sum(added_micros) / to_micros(HOUR)).alias("covered_hours"),
    )
    meter_periods = explode_by_period(get_registered_meters(topology))
    return lookup_join(meter_periods, coverage, keys).fillna(
        0, ["interval_count", "covered_hours"]
    )


def topology_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete, duplicate, empty, inverted or overlapping intervals, and those after a gap."""
    return find_interval_issues(Inputs(spark, data_dir).table("meter_topology"))


def topology_timeline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping intervals into one timeline per meter, so no reading counts twice."""
    return resolve_timeline_overlaps(Inputs(spark, data_dir).table("meter_topology"))


def region_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meters moving from one region to another in each month."""
    return count_region_transfers(Inputs(spark, data_dir).table("meter_topology"))


def region_daily_meter_counts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Count the meters in each region on every day of the year."""
    return count_daily_meters(
        Inputs(spark, data_dir).table("meter_topology"), start_date, end_date
    )


def ninety_day_period_grid(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = utc(2024, 1, 1),
    end_time: datetime = utc(2025, 1, 1),
) -> DataFrame:
    """Generate 90-day periods for every meter and measure the interval coverage of each."""
    topology = Inputs(spark, data_dir).table("meter_topology")
    return compute_period_coverage(topology, start_time, end_time, timedelta(days=90))
