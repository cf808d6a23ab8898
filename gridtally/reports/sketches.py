"""Approximate aggregates from fixed-size sketches, computed in one pass with minimal shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from gridtally.functions.values import all_not_null, is_finite
from gridtally.plans.readings import CHANNELS, READING_KEY, reading_date
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.tables import Table

# 2^14 registers take 8 kB and give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
# With this many counters, the error in a meter's row count is at most 0.1% of the feed's rows.
_TRACKED_METERS = 4_096

QUANTILES = {"p05": 0.05, "p50": 0.50, "p95": 0.95, "p99": 0.99}


def build_hll_sketches(deliveries: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of meters and readings per feed and date."""
    return (
        deliveries.filter(all_not_null(*READING_KEY))
        .groupBy("feed", reading_date())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("meter_id", _REGISTER_BITS).alias("meters"),
            hll_sketch_agg(xxhash64(*READING_KEY), _REGISTER_BITS).alias("readings"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates per feed and date, per feed, per date and overall.

    A null grouping key marks a total across all values of that key.
    """
    agg_exprs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("meters", "readings")
        ],
    ]
    keys = ["feed", "reading_date"]
    subtotals = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns one row even for empty input.
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def estimate_value_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of the finite delivered values per date and channel."""
    is_valid = isnotnull("reading_timestamp") & col("reading_type").isin(*CHANNELS)
    estimates = percentile_approx(
        "reading_value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deliveries.filter(is_valid & is_finite("reading_value"))
        .groupBy(reading_date(), "reading_type")
        .agg(
            count("*").alias("row_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(deliveries: DataFrame, min_share: float = 0.0175) -> DataFrame:
    """Find the meters estimated to send at least `min_share` of a feed's rows.

    The default allows for estimation error: it reports every meter with at least 2% of the rows
    and none with less than 1.5%.
    """
    top_meters = call_function(
        "approx_top_k",
        col("meter_id"),
        lit(math.ceil(2 / min_share)),
        lit(_TRACKED_METERS),
    )
    return (
        deliveries.filter(isnotnull("meter_id"))
        .groupBy("feed")
        .agg(count("*").alias("feed_rows"), top_meters.alias("senders"))
        .select("feed", "feed_rows", inline("senders").alias("meter_id", "approx_rows"))
        .filter(col("approx_rows") >= min_share * col("feed_rows"))
        .select("feed", "meter_id", "feed_rows", "approx_rows")
    )


def approx_reporting_meters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct meters and readings."""
    table = Table(
        spark, out_dir or new_scratch_path(spark, "sketches"), Layout(file_bytes=None)
    )
    table.overwrite(build_hll_sketches(Inputs(spark, data_dir).deliveries()))
    return combine_sketches(table.read())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of delivered values per channel to monitor drift."""
    return estimate_value_quantiles(Inputs(spark, data_dir).deliveries())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's heavy-hitter meters with their estimated row counts."""
    return find_heavy_hitters(Inputs(spark, data_dir).deliveries())
