"""Inspect, compact and recluster a date-partitioned table's files without changing its data."""

import math
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    percentile_approx,
    size,
    sqrt,
    unix_micros,
    when,
)

from gridtally.functions.time import is_in_dates
from gridtally.plans.readings import READINGS_LAYOUT, get_current_values
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.tables import Dates, Table

# Recluster a partition if point lookups scan more than this multiple of the ideal share of files.
_MAX_SPREAD = 2.0


def find_dates_to_compact(table: Table) -> set[date | None]:
    """Return the date partitions that have too many small files or an oversized file."""
    target_bytes = table.layout.file_bytes

    def needs_compaction(sizes: Collection[int]) -> bool:
        ideal_files = sum(sizes) / target_bytes
        max_files = 1 if ideal_files < 0.5 else math.ceil(1.5 * ideal_files) + 1
        return len(sizes) > max_files or max(sizes, default=0) > 2 * target_bytes

    return {
        day for day in table.dates() if needs_compaction(table.file_sizes(day).values())
    }


def recluster(table: Table, dates: Dates | None = None) -> None:
    """Rewrite the given date partitions (all by default) using the table's layout."""
    table.recover()
    table.rewrite(table.read(dates), dates)


def compact(table: Table) -> dict[date | None, tuple[int, int]]:
    """Compact partitions as needed and return each date's file count before and after."""
    table.recover()
    counts_before = {day: len(table.file_sizes(day)) for day in table.dates()}
    if dates_to_compact := find_dates_to_compact(table):
        recluster(table, dates_to_compact)
    return {
        day: (count, len(table.file_sizes(day))) for day, count in counts_before.items()
    }


def compact_feed(table: Table) -> DataFrame:
    """Compact a deliveries table and report row statistics and file counts per date."""
    day = col("reading_date")
    file_counts = compact(table)

    def file_count(index: int) -> Column:
        counts = [
            when(is_in_dates(day, [key]), pair[index])
            for key, pair in file_counts.items()
        ]
        return coalesce(*counts, lit(0)).cast("long")

    return (
        table.read()
        .groupBy(day)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("meter_id").alias("meter_count"),
            F.sum("reading_value").alias("value_sum"),
        )
        .withColumns({"files_before": file_count(0), "files_after": file_count(1)})
    )


def build_layout_report(readings: Table) -> DataFrame:
    """Report file sizes, clustering quality and the recommended `action` per date partition.

    `time_spread` and `meter_spread` are the fraction of the partition's files that a point lookup
    by timestamp or meter must scan, based on per-file min/max statistics. `ideal_spread` is that
    fraction if the files split the time and meter ranges into an even grid.
    """
    dimensions = {"time": unix_micros("reading_timestamp"), "meter": col("meter_id")}
    rows = readings.read().select(
        "reading_date",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        *[value.alias(dim) for dim, value in dimensions.items()],
    )
    file_stats = rows.groupBy("reading_date", "file", "size").agg(
        F.count("*").alias("rows"),
        *[F.min(dim).alias(f"{dim}_min") for dim in dimensions],
        *[F.max(dim).alias(f"{dim}_max") for dim in dimensions],
    )
    # Probe at each partition's own quantiles so that gaps in the IDs don't overstate data skipping.
    quantiles = [(step + 0.5) / 50 for step in range(50)]
    probes = rows.groupBy("reading_date").agg(
        *[
            percentile_approx(dim, quantiles, 200).alias(f"{dim}_probes")
            for dim in dimensions
        ]
    )

    def compute_spread(dim: str) -> Column:
        low = col(f"{dim}_min")
        high = col(f"{dim}_max")
        hits = size(F.filter(f"{dim}_probes", lambda probe: probe.between(low, high)))
        return avg(hits / len(quantiles)).alias(f"{dim}_spread")

    report = (
        file_stats.join(probes, "reading_date")
        .groupBy("reading_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("rows").alias("row_count"),
            F.sum("size").alias("total_bytes"),
            F.min("size").alias("smallest_file_bytes"),
            F.max("size").alias("largest_file_bytes"),
            *map(compute_spread, dimensions),
        )
        .withColumn("ideal_spread", 1 / sqrt("files"))
    )
    needs_compaction = is_in_dates("reading_date", find_dates_to_compact(readings))
    is_unclustered = greatest("time_spread", "meter_spread") > _MAX_SPREAD * col(
        "ideal_spread"
    )
    action = (
        when(needs_compaction, "compact")
        .when(is_unclustered, "recluster")
        .otherwise("keep")
    )
    return report.withColumn("action", action)


def readings_clustered_rewrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the readings, then recluster them to enable data skipping by time or meter."""
    table = _get_or_create_readings_table(spark, data_dir, out_dir)
    recluster(table)
    return table.read()


def table_layout_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which date partitions of the readings table need compaction or reclustering."""
    return build_layout_report(_get_or_create_readings_table(spark, data_dir, out_dir))


def _get_or_create_readings_table(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Table:
    """Return the readings table at `out_dir`, running a fast, unclustered load if it is missing."""
    table = Table(
        spark, out_dir or new_scratch_path(spark, "readings"), READINGS_LAYOUT
    )
    if not table.exists():
        readings = get_current_values(Inputs(spark, data_dir).deliveries())
        unclustered_table = Table(
            spark, table.path, replace(READINGS_LAYOUT, file_bytes=None)
        )
        unclustered_table.create(
            readings.select(
                "reading_date", *READINGS_LAYOUT.cluster_columns, "reading_value"
            )
        )
    return table
