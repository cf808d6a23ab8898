"""Check that writing large files from packed batches preserves rows and order with minimal shuffle."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from gridtally import queries
from gridtally.operators.parcels import sorted_groups
from gridtally.plans.maintenance import compact
from gridtally.plans.readings import (
    READING_KEY,
    READINGS_LAYOUT,
    to_changes,
    merge_readings,
)
from gridtally.sources import layout
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import SORT_SETTING, Layout, one_file_per_date
from gridtally.sources.merges import replace_keys, upsert_into
from gridtally.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.made_up import date_at
from tests.settings import NO_BROADCAST_CONF
from tests.stops import list_data_files, stopped_while_replacing

LAYOUT = Layout("date", ("hour", "name", "id"), in_parts=True)
DATES = [None, date(1, 1, 1), date_at(0)]


@pytest.fixture
def rows(spark):
    """Return a DataFrame with ties, nulls, NaN and non-ASCII text, spread across `DATES`."""
    return spark.range(60_000, numPartitions=3).selectExpr(
        "id",
        "nullif(int(pmod(xxhash64(id), 5)), 0) AS hour",
        "get(array('a', 'B', 'é', ''), int(id % 5)) AS name",
        "if(id % 7 = 0, double('NaN'), nullif(xxhash64(id) % 9999, 3) / 100) AS value",
        f"get(array(DATE '{DATES[1]}', DATE '{DATES[2]}'), int(id % 3)) AS date",
    )


@pytest.fixture
def parcel_writes(configure, monkeypatch):
    """Treat every file as large, and spy on `sorted_groups` to record batched writes."""
    configure({SORT_SETTING: "0"})
    monkeypatch.setattr(layout, "sorted_groups", Mock(wraps=sorted_groups))
    return layout.sorted_groups


def is_sorted(table, columns) -> bool:
    keys = table.select(columns)
    return keys == keys.sort_by(
        [(name, "ascending") for name in columns], null_placement="at_start"
    )


def test_multi_chunk_groups_are_complete_and_sorted(rows):
    sorted_df = sorted_groups(rows, col("id") % 2, [0, 1, 5], ["hour", "name"], 100_000)
    actual = sorted_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop("task"), rows)
    assert len(actual["task"].unique()) == 2
    assert is_sorted(actual, ["task", "hour", "name"])


def test_large_partition_plan_shuffles_and_sorts_only_packed_batches(rows, capsys):
    one_file_per_date(rows, LAYOUT, DATES, 100 * 2**20).explain()
    output_plan, packed_plan, input_plan = capsys.readouterr().out.split("MapInArrow")
    assert "Sort" in packed_plan and "Exchange" in packed_plan
    assert (
        "Sort" not in output_plan + input_plan
        and "Exchange" not in output_plan + input_plan
    )


def test_large_partition_without_cluster_columns_skips_sort(rows, capsys):
    partitioned_df = one_file_per_date(rows, Layout("date"), DATES, 100 * 2**20).drop(
        layout.PART
    )
    partitioned_df.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Sort" not in plan
    actual = partitioned_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop("task"), rows)
    assert (
        len(actual.group_by(["task", "date"]).aggregate([]))
        == len(actual["task"].unique())
        == 3
    )


@pytest.mark.parametrize("file_bytes", [2**27, 40_000])
def test_batched_writes_are_sorted_and_recover_from_interrupted_update(
    spark, rows, configure, tmp_path, file_bytes
):
    configure({SORT_SETTING: "0"})
    table = Table(spark, tmp_path, replace(LAYOUT, file_bytes=file_bytes))
    table.create(rows)
    is_updated = col("id") % 9_000 == 1
    updated_df = rows.withColumn(
        "value", when(is_updated, -1.0).otherwise(col("value"))
    )
    with stopped_while_replacing(table):
        replace_keys(
            table, rows.filter(is_updated).select("id"), updated_df.filter(is_updated)
        )
    table.recover()

    assert_same_rows(table.read(), updated_df)
    assert table.dates() == set(DATES) and len(list_data_files(table)) == len(
        table.parts()
    )
    assert (len(table.parts()) > len(DATES)) == (file_bytes == 40_000)
    for file in list_data_files(table):
        assert is_sorted(pq.ParquetFile(file).read(), LAYOUT.cluster_columns)


def test_premerged_upsert_shuffles_before_partial_aggregation(
    spark, odd_dir, tmp_path, configure, capsys
):
    def merge_and_explain(combined_df):
        merged_df = merge_readings(combined_df)
        merged_df.explain()
        return merged_df

    configure(NO_BROADCAST_CONF)
    deliveries = Inputs(spark, odd_dir).deliveries()
    table = Table(spark, tmp_path, READINGS_LAYOUT)
    for feed_filter in ("feed < 3", "feed = 3"):
        changes = merge_readings(to_changes(deliveries.filter(feed_filter)))
        upsert_into(table, changes, READING_KEY, merge_and_explain, premerged=True)
    plan = capsys.readouterr().out
    assert plan.index("partial_max") < plan.index("Exchange")
    assert_same_rows(table.read(), merge_readings(to_changes(deliveries)))


def test_batched_compaction_preserves_all_rows(spark, rows, tmp_path, parcel_writes):
    table = Table(spark, tmp_path, Layout("date"))
    table.append(rows.union(rows))
    assert compact(table) == dict.fromkeys(DATES, (6, 1))
    assert_same_rows(table.read(), rows.union(rows))
    assert parcel_writes.called
