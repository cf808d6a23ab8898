"""Tests that stages buffering rows in memory scale task count, not task size, with the input."""

import re

import pytest

from gridtally import queries
from gridtally.operators.skew import TASK_ROWS_SETTING
from gridtally.plain_sql import get_plain_sql
from gridtally.scratch import estimate_scan_bytes
from gridtally.sources.inputs import Inputs
from gridtally.streaming import confirmations
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def tasks_of(spark, odd_dir, configure, capsys):
    """Check a query against its reference SQL and read the partition count from its plan."""

    def count_tasks(query, max_task_rows):
        configure({TASK_ROWS_SETTING: str(max_task_rows)})
        result = query(spark, odd_dir)
        result.explain()
        assert_same_rows(result, run_sql(get_plain_sql(query), odd_dir))
        return int(
            re.search(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[1]
        )

    return count_tasks


def test_tie_conflicts_task_count_scales_with_input_size(spark, odd_dir, tasks_of):
    input_bytes = estimate_scan_bytes(Inputs(spark, odd_dir).deliveries())
    assert tasks_of(queries.sequence_tie_conflicts, input_bytes // 160) >= 40


@pytest.mark.usefixtures("any_group_size")
def test_stuck_runs_task_count_scales_with_input_size(spark, odd_dir, tasks_of):
    input_bytes = estimate_scan_bytes(Inputs(spark, odd_dir).deliveries())
    assert tasks_of(queries.stuck_meter_runs, input_bytes // 160) >= 40


def test_reading_grid_task_count_scales_with_row_count(spark, odd_dir, tasks_of):
    row_count = run_sql(get_plain_sql(queries.expected_reading_grid), odd_dir).num_rows
    assert tasks_of(queries.expected_reading_grid, row_count // 40) >= 40


def test_confirmations_task_count_scales_with_input_size(
    spark, odd_dir, tasks_of, monkeypatch
):
    def count_and_explain(df, count_confirmations=confirmations._count_confirmations):
        counts = count_confirmations(df)
        counts.explain()
        return counts

    monkeypatch.setattr(confirmations, "_count_confirmations", count_and_explain)
    input_bytes = sum(
        estimate_scan_bytes(Inputs(spark, odd_dir).feeds()[feed]) for feed in (1, 2)
    )
    assert tasks_of(queries.stream_feed_confirmation, input_bytes // 400) >= 40
