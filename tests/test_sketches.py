"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from gridtally import queries
from gridtally.plain_sql import with_definitions
from gridtally.reports.sketches import find_heavy_hitters
from tests.comparing import collect_rows, run_sql
from tests.made_up import at


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = """
        SELECT feed, reading_date, count(*) AS row_count, count(DISTINCT meter_id) AS meters,
               count(DISTINCT (meter_id, reading_timestamp)) AS readings
        FROM shaped WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
        GROUP BY CUBE (feed, reading_date) ORDER BY feed NULLS LAST, reading_date NULLS LAST"""
    exact = [
        tuple(row.values())
        for row in run_sql(with_definitions(exact), data_dir).to_pylist()
    ]
    estimated = collect_rows(queries.approx_reporting_meters(spark, data_dir))
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    groups = """
        SELECT reading_date, reading_type, list(reading_value ORDER BY reading_value) AS rising
        FROM shaped
        WHERE reading_date IS NOT NULL AND isfinite(reading_value)
          AND reading_type IN ('A', 'B', 'C', 'D')
        GROUP BY ALL ORDER BY 1, 2"""
    groups = run_sql(with_definitions(groups), data_dir).to_pylist()
    estimated = collect_rows(queries.approx_value_quantiles(spark, data_dir))
    for (day, channel, count, *quantiles), group in zip(estimated, groups, strict=True):
        values = np.array(group["rising"])
        assert (day, channel, count) == (
            group["reading_date"],
            group["reading_type"],
            len(values),
        )
        for probability, quantile in zip(
            (0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            ranks = np.flatnonzero(values == quantile) + 1
            assert abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_heavy_hitters_per_feed_are_within_error_bounds(spark, data_dir):
    exact = """
        SELECT feed, meter_id, count(*) AS sent, sum(sent) OVER (PARTITION BY feed)::BIGINT AS total
        FROM deliveries WHERE meter_id IS NOT NULL GROUP BY feed, meter_id"""
    exact = run_sql(with_definitions(exact), data_dir).to_pandas()
    joined = exact.merge(
        queries.approx_heavy_senders(spark, data_dir).toPandas(), how="outer"
    )
    reported = joined.dropna()
    unreported = joined[joined.approx_rows.isna()]
    assert len(reported) and (reported.feed_rows == reported.total).all()
    assert (reported.sent >= 0.015 * reported.total).all()
    assert (abs(reported.approx_rows - reported.sent) <= 0.0025 * reported.total).all()
    assert (unreported.sent < 0.02 * unreported.total).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    meter_id = when(bucket < 20, -1).when(bucket < 34, -2).otherwise(col("id"))
    df = spark.range(300_000).select(lit(1).alias("feed"), meter_id.alias("meter_id"))
    assert collect_rows(find_heavy_hitters(df)) == [
        (1, -1, 300_000, pytest.approx(6_000, abs=750))
    ]


def make_off_tick_keys(spark, start, count):
    timestamp = timestamp_micros(unix_micros(lit(at())) + col("id") * 1_000 + 1)
    columns = {"meter_id": lit(7).cast("long"), "reading_timestamp": timestamp}
    return spark.range(start, start + count).withColumns(columns)


def count_maybe_known(key_filter, keys):
    return key_filter.screen(keys).where("maybe_known").count()
