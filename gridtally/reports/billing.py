"""Price scaled consumption by time of use, in the local time of each reading's region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    from_utc_timestamp,
    isnotnull,
    lit,
    sequence,
    split,
    trunc,
    weekday,
    when,
)

from gridtally.functions.time import HOUR, floor_time, utc_date, utc_hour
from gridtally.operators.joins import lookup_join, salted_lookup_join
from gridtally.operators.upsert import latest_rows
from gridtally.plans.enrichment import get_enriched_values
from gridtally.scratch import materialize_lookup, materialize
from gridtally.sources.inputs import Inputs

# IANA time zone IDs that Java accepts but omits from `ZoneId.getAvailableZoneIds()`.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def price_by_time_of_use(
    enriched: DataFrame, tariffs: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute consumption and cost per meter, local month and tariff band.

    Each region uses the time zone of its latest entry in `zones`, or UTC if that is missing or
    invalid. The latest tariff covering a local hour sets the band and price, even if they are null.
    `unpriced_readings` counts the readings with no quantity or no price.
    """
    with_zones = salted_lookup_join(enriched, _get_region_time_zones(zones), ["region"])
    local_time = from_utc_timestamp(
        "reading_timestamp", coalesce("time_zone", lit("UTC"))
    )
    hourly = materialize(
        with_zones.groupBy(
            "meter_id", floor_time(local_time, HOUR).alias("local_hour")
        ).agg(
            count("*").alias("readings"),
            count("reading_value_multiplier").alias("measured"),
            F.sum("reading_value_multiplier").alias("quantity"),
        )
    )
    rates = materialize_lookup(
        _get_hourly_rates(hourly.select("local_hour").distinct(), tariffs)
    )
    month = trunc(utc_date("local_hour"), "month").alias("month_start")
    priced_count = when(isnotnull("price"), col("measured")).otherwise(0)
    return (
        lookup_join(hourly, rates, ["local_hour"])
        .groupBy("meter_id", month, "band")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(col("readings") - priced_count).alias("unpriced_readings"),
            F.sum("quantity").alias("scaled_total"),
            F.sum(col("quantity") * col("price")).alias("amount"),
        )
    )


def _get_region_time_zones(zones: DataFrame) -> DataFrame:
    """Return regions whose latest entry is an IANA zone. Spark itself would also accept "PST"."""
    jvm_zones = (
        zones.sparkSession._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    names = [
        name
        for name in jvm_zones.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    ]
    valid_zones = split(lit(" ".join([*names, *_UNLISTED_ZONES])), " ")
    latest = latest_rows(zones, ["region"], ["entry_id"])
    return latest.filter(array_contains(valid_zones, col("time_zone"))).drop("entry_id")


def _get_hourly_rates(hours: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return the band and price of each `local_hour` with a tariff (at most 24 rows per day)."""
    by_hour_of_week = (
        tariffs.withColumn("weekday", explode("weekdays"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(_tariff_covers_hour(col("hour")))
        .drop("weekdays", "from_hour", "to_hour")
    )
    dedup_keys = ["weekday", "hour", "valid_from", "valid_to"]
    rates = latest_rows(by_hour_of_week, dedup_keys, ["tariff_id"])
    day = utc_date("local_hour")
    is_valid = (col("valid_from") <= day) & coalesce(day < col("valid_to"), lit(True))
    applicable_rates = (
        hours.withColumns({"weekday": weekday(day) + 1, "hour": utc_hour("local_hour")})
        .join(rates, ["weekday", "hour"])
        .filter(is_valid)
        .select("local_hour", "tariff_id", "band", "price")
    )
    return latest_rows(applicable_rates, ["local_hour"], ["tariff_id"]).drop(
        "tariff_id"
    )


def _tariff_covers_hour(hour: Column) -> Column:
    """Check whether a tariff covers `hour`. Ranges such as 22 to 6 wrap around midnight."""
    from_start = col("from_hour") <= hour
    before_end = hour < col("to_hour")
    wraps_midnight = col("from_hour") > col("to_hour")
    return when(wraps_midnight, from_start | before_end).otherwise(
        from_start & before_end
    )


def time_of_use_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each meter's scaled consumption by tariff band and month, in its region's time zone."""
    inputs = Inputs(spark, data_dir)
    tariffs = inputs.table("tariffs")
    zones = inputs.table("region_time_zones")
    return price_by_time_of_use(get_enriched_values(inputs), tariffs, zones)
