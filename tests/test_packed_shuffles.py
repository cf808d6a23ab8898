"""Tests that shuffling readings as packed batches preserves results and reduces shuffle size."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_json

from gridtally import queries
from gridtally.operators import parcels, upsert
from gridtally.operators.parcels import PACK_SETTING
from gridtally.operators.skew import TASK_ROWS_SETTING
from gridtally.operators.upsert import latest_rows
from gridtally.plain_sql import get_plain_sql
from gridtally.plans import enrichment
from gridtally.plans.readings import (
    READING_KEY,
    shuffle_by_reading,
    merge_readings,
    merge_with_rejects,
    shape,
)
from gridtally.scratch import materialize
from gridtally.sources import merges
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import SORT_SETTING
from gridtally.sources.schemas import DELIVERIES_SCHEMA
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import at, frame
from tests.settings import NO_BROADCAST_CONF

PACKED_SHUFFLE_CONF = {**NO_BROADCAST_CONF, PACK_SETTING: "0", SORT_SETTING: "0"}


@pytest.fixture
def is_packed(capsys):
    """Return a check that a DataFrame comes from a packed shuffle with no later exchange."""

    def check(df):
        df.explain()
        downstream_plan, unpack_node, _ = capsys.readouterr().out.partition(
            "ArrowWindowPython"
        )
        return bool(unpack_node) and not re.search(r"\bExchange", downstream_plan)

    return check


def assert_matches_reference_sql(spark, query, data_dir):
    assert_same_rows(query(spark, data_dir), run_sql(get_plain_sql(query), data_dir))


@pytest.mark.parametrize("scale", [1, 100, 1_000])
def test_serialization_compresses_decimals_and_preserves_doubles_exactly(scale):
    edge_cases = [
        -0.0,
        np.nan,
        np.inf,
        -np.inf,
        1e308,
        5e-324,
        0.1 + 0.2,
        2.0**32,
        None,
    ]
    values = pa.array(
        edge_cases + list(np.random.default_rng(0).integers(50_000, size=5_000) / scale)
    )
    ids = [-(2**63), 2**63 - 1, *range(len(values) - 2)]
    table = pa.table(
        {"id": ids, "nothing": pa.nulls(len(values), pa.string()), "value": values}
    )
    payload = parcels._serialize_table(table)
    decoded = parcels._deserialize_table(pa.scalar(payload), table.schema)
    assert len(payload) < 2.6 * len(table)
    assert decoded.drop("value") == table.drop("value")
    assert list(map(repr, decoded["value"].to_pylist())) == list(
        map(repr, values.to_pylist())
    )


def test_serialization_deduplicates_values_repeated_in_channel_columns():
    rng = np.random.default_rng(0)
    values = rng.integers(50_000, size=20_000) / 100
    channel_ids = rng.integers(4, size=20_000)
    channels = {
        f"channel_{i}": pa.array(values, mask=channel_ids != i) for i in range(4)
    }
    table = pa.table({"value": values, **channels})
    payload = parcels._serialize_table(table)
    assert parcels._deserialize_table(pa.scalar(payload), table.schema) == table
    assert len(payload) < 1.1 * len(parcels._serialize_table(table.drop("value")))


def test_serialization_distinguishes_duplicates_from_doubles_that_only_compare_equal():
    edge_cases = [0.0, -0.0, np.nan, np.inf, 0.1 + 0.2, 0.3, None]
    table = pa.Table.from_pylist(
        [{"value": a, "channel": b} for a in edge_cases for b in edge_cases]
    )
    for subset in (table, table[3:40], table[-len(edge_cases) :]):
        decoded = parcels._deserialize_table(
            pa.scalar(parcels._serialize_table(subset)), table.schema
        )
        assert repr(decoded.to_pylist()) == repr(subset.to_pylist())


def test_packed_deliveries_merge_without_extra_shuffle(
    spark, odd_dir, configure, is_packed
):
    def merge_deliveries():
        df = merge_with_rejects(Inputs(spark, odd_dir).deliveries())
        return df.withColumn("rejected", to_json("rejected"))

    expected = merge_deliveries().toArrow()
    configure(PACKED_SHUFFLE_CONF)
    assert is_packed(merge_deliveries())
    assert_same_rows(merge_deliveries(), expected)


def test_bucketing_colocates_adjacent_meters_and_distributes_timestamps(
    spark, configure
):
    deliveries = spark.range(200_000).selectExpr(
        "id % 500 AS meter_id",
        "timestamp_seconds(900 * (id DIV 500)) AS reading_timestamp",
        "pmod(xxhash64(id), 50000) / 100 AS reading_value",
        "'A' AS reading_type",
        "timestamp_seconds(0) AS arrival_timestamp",
    )
    configure({PACK_SETTING: "0", TASK_ROWS_SETTING: "10000"})
    shuffled = shuffle_by_reading(materialize(deliveries)).toArrow()
    assert_same_rows(shuffled.drop(parcels.BUCKET), deliveries)
    assert (
        len(shuffled.group_by(["reading_timestamp", parcels.BUCKET]).aggregate([]))
        == 400
    )
    bucket_sizes = np.bincount(shuffled[parcels.BUCKET].to_numpy())
    assert len(bucket_sizes) > 4 and bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_superseded_hot_key_deliveries_are_pruned_before_shuffle(spark, configure):
    rng = random.Random(0)
    values = [None, None, None, float("nan"), -1.0, 2.5, 7.0]
    types = [None, "A", "B", "é"]
    rows = [
        (i % 20, at(), rng.choice(values), rng.choice(types), at(0, rng.randrange(40)))
        for i in range(4_000)
    ]
    deliveries = materialize(frame(spark, rows, DELIVERIES_SCHEMA).coalesce(1))
    configure(PACKED_SHUFFLE_CONF)
    shuffled = shuffle_by_reading(deliveries)
    order_by = ["arrival_timestamp"]
    assert shuffled.count() <= 20 * 2 * len(types)
    assert_same_rows(merge_readings(shape(shuffled)), merge_readings(shape(deliveries)))
    assert_same_rows(
        *[latest_rows(df, READING_KEY, order_by) for df in (shuffled, deliveries)]
    )


@pytest.fixture
def packed_shuffles_of(spark, odd_dir, configure, monkeypatch):
    """Check a query against its reference SQL and count its packed merges and joins."""

    def count_packed_shuffles(query):
        configure(PACKED_SHUFFLE_CONF)
        in_buckets_spy = Mock(wraps=parcels.in_buckets)
        for module in (upsert, enrichment):
            monkeypatch.setattr(module, "in_buckets", in_buckets_spy)
        assert_matches_reference_sql(spark, query, odd_dir)
        return in_buckets_spy.call_count

    return count_packed_shuffles


def test_latest_row_upsert_uses_one_packed_shuffle_per_feed(packed_shuffles_of):
    assert packed_shuffles_of(queries.latest_row_upsert) == 3
