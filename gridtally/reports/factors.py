"""Daily voltage factor reports: change log, forward-filled calendar and validity ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    isnotnull,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from gridtally.functions.values import is_distinct_from
from gridtally.operators.joins import salted_lookup_join
from gridtally.operators.ordered import RunningAggregate, with_running
from gridtally.operators.reshape import explode_dates
from gridtally.operators.upsert import latest_rows
from gridtally.plans.factors import FACTOR_KEY, get_max_factors
from gridtally.sources.inputs import Inputs


def build_change_log(factors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per distinct update with the old factor, the new factor and the outcome."""
    new_value = col("new_multiplier")
    updates = updates.distinct().withColumnRenamed(
        "voltage_multiplier", "new_multiplier"
    )
    previous_update_agg = RunningAggregate(
        F.max, struct("update_id", new_value), "before"
    )
    update_history = with_running(
        updates, FACTOR_KEY, ["update_id"], previous=previous_update_agg
    )
    stored_factors = get_max_factors(factors).withColumn("matched", lit(True))

    previous_update = col("previous")
    is_matched = isnotnull("matched")
    old_value = when(previous_update.isNull(), col("voltage_multiplier")).otherwise(
        previous_update["new_multiplier"]
    )
    outcome = when(~is_matched, "unmatched").when(
        is_distinct_from(old_value, new_value), "changed"
    )
    return salted_lookup_join(update_history, stored_factors, FACTOR_KEY).select(
        "update_id",
        *FACTOR_KEY,
        when(is_matched, old_value).alias("old_multiplier"),
        new_value,
        outcome.otherwise("unchanged").alias("outcome"),
    )


def forward_fill_calendar(
    factors: DataFrame, meters: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the last known factor and its date per date and meter, for meters in either input."""
    reading_date = col("reading_date")
    known_factors = factors.dropna().filter(reading_date <= end_date)
    # Clamp earlier factors to the start date and add a null placeholder there for every meter.
    # After deduplication, the window sees at most one row per meter and calendar date.
    entries = known_factors.select(
        "meter_id",
        greatest(reading_date, lit(start_date)).alias("valid_from"),
        reading_date.alias("factor_date"),
        "voltage_multiplier",
    ).unionByName(
        meters.select("meter_id")
        .union(factors.select("meter_id"))
        .dropna()
        .withColumn("valid_from", lit(start_date)),
        allowMissingColumns=True,
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("meter_id").orderBy("valid_from")
    )
    validity_ranges = latest_rows(
        entries, ["meter_id", "valid_from"], ["factor_date"]
    ).withColumn("valid_through", coalesce(date_sub(next_valid_from, 1), lit(end_date)))
    calendar = explode_dates(
        validity_ranges, "reading_date", "valid_from", "valid_through"
    )
    return calendar.select(*FACTOR_KEY, "voltage_multiplier", "factor_date")


def build_validity_ranges(factors: DataFrame) -> DataFrame:
    """Collapse each meter's consecutive dates with the same factor into date ranges."""
    keys = ["meter_id", "voltage_multiplier"]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("reading_date"))
    return (
        get_max_factors(factors.dropna())
        .withColumn("run", unix_date("reading_date") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
        )
        .select(
            "meter_id", "first_date", "last_date", "voltage_multiplier", "day_count"
        )
    )


def factor_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the old and new value of every factor correction for downstream consumers."""
    inputs = Inputs(spark, data_dir)
    return build_change_log(
        inputs.table("meter_voltage"), inputs.table("voltage_updates")
    )


def factor_calendar_fill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 1),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Build a daily factor calendar for every meter, forward-filling missing dates."""
    inputs = Inputs(spark, data_dir)
    return forward_fill_calendar(
        inputs.table("meter_voltage"),
        inputs.table("meter_topology"),
        start_date,
        end_date,
    )


def factor_validity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the daily factor table into validity ranges."""
    return build_validity_ranges(Inputs(spark, data_dir).table("meter_voltage"))
