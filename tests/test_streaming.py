"""Tests that streaming results match batch regardless of batching, order, replays and restarts."""

import pytest

from gridtally import queries
from gridtally.plain_sql import get_plain_sql
from gridtally.sources.inputs import Inputs
from gridtally.sources.schemas import FEEDS
from gridtally.sources.tables import Table
from gridtally.streaming.runner import union_batches, drain_streams
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import append_file, at, generate_edge_case_tables, write_tables
from tests.stops import stopped_at

STREAMING_TABLES = (*FEEDS.values(), "voltage_updates")


@pytest.mark.parametrize(
    "job, write",
    [
        (queries.stream_drop_resends, "append"),
        (queries.stream_factor_upsert, "rewrite"),
        (queries.stream_feed_confirmation, "rewrite"),
        (queries.stream_overload_alerts, "append"),
        (queries.stream_reporting_sessions, "rewrite"),
        (queries.stream_silent_meters, "rewrite"),
        (queries.stream_sliding_traffic, "rewrite"),
    ],
)
def test_incremental_runs_with_replay_match_batch_result(spark, tmp_path, job, write):
    """Interrupt the second run after its write but before Spark commits the micro-batch."""
    tables = generate_edge_case_tables(seed=3)
    initial_rows = {name: tables[name][::2] for name in STREAMING_TABLES}
    data_dir = write_tables(tmp_path / "in", tables | initial_rows)
    out_dir = str(tmp_path / "out")
    job(spark, data_dir, out_dir)

    for name in STREAMING_TABLES:
        append_file(data_dir, name, tables[name][1::2])
    if write:
        with stopped_at(Table, write, after=True):
            job(spark, data_dir, out_dir)
    assert_same_rows(
        job(spark, data_dir, out_dir), run_sql(get_plain_sql(job), data_dir)
    )


def test_batch_without_valid_rows_is_noop(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {FEEDS[1]: [(1, at(), 20.0, "A", at(1))]})
    before = collect_rows(
        queries.stream_sliding_traffic(spark, data_dir, str(tmp_path / "out"))
    )
    append_file(data_dir, FEEDS[1], [(None,) * 5])
    assert (
        collect_rows(
            queries.stream_sliding_traffic(spark, data_dir, str(tmp_path / "out"))
        )
        == before
    )


def test_delivers_rows_exactly_once_when_feeds_are_added_paused_and_resumed(
    spark, tmp_path
):
    tables = {name: [(feed, at(), 1.0, "A", at(1))] for feed, name in FEEDS.items()}
    inputs = Inputs(spark, write_tables(tmp_path / "in", tables))
    target = Table(spark, tmp_path)

    def consume_meter_ids(feeds):
        rows = []
        drain_streams(
            inputs.feed_streams(feeds),
            target,
            lambda batches: rows.extend(union_batches(batches).collect()),
        )
        return sorted(row.meter_id for row in rows)

    assert consume_meter_ids([1, 2]) == [1, 2]
    append_file(inputs.data_dir, FEEDS[1], [(4, at(), 1.0, "A", at(2))])
    assert consume_meter_ids([1, 2, 3]) == [3, 4]
    assert consume_meter_ids([1, 2, 3]) == []
    for feed in (1, 2):
        append_file(inputs.data_dir, FEEDS[feed], [(4 + feed, at(), 1.0, "A", at(3))])
    assert consume_meter_ids([1, 3]) == [5]
    assert consume_meter_ids([2]) == [6]
