"""Tests for session defaults, user overrides and concurrent execution."""

import threading

import pytest

from gridtally.session import configure, scale_shuffle_partitions, run_concurrently

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_configure_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    configure(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(spark):
    session = spark.newSession()
    scale_shuffle_partitions(session, 2**36)
    assert session.conf.get(INITIAL_PARTITIONS_SETTING, None) is None

    session.conf.unset("spark.sql.shuffle.partitions")
    for input_bytes, expected in (
        (2**30, None),
        (2**63 - 1, None),
        (2**36, "8192"),
        (2**34, "8192"),
    ):
        scale_shuffle_partitions(session, input_bytes)
        assert session.conf.get(INITIAL_PARTITIONS_SETTING, None) == expected


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("first step")

    def count_after_failure():
        results.append(failed.wait(10) and spark.range(3).count())

    with pytest.raises(ValueError, match="first step"):
        run_concurrently(spark, fail, count_after_failure)
    assert results == [3]
