"""Tests for generic operators, using small examples and brute-force checks on generated data."""

import random
from collections import Counter
from datetime import date
from itertools import chain, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally.functions.draws import uniform_choice, uniform, uniform_int
from gridtally.functions.time import (
    DAY,
    QUARTER_HOUR,
    parse_utc,
    utc,
    utc_date,
    utc_hour,
)
from gridtally.operators import slots
from gridtally.operators.joins import interval_join
from gridtally.operators.ordered import (
    RunningAggregate,
    find_equal_value_runs,
    with_running,
)
from gridtally.operators.percentiles import exact_percentiles
from gridtally.operators.reshape import (
    spread_to_columns,
    explode_dates,
    explode_periods,
    explode_timestamps,
)
from gridtally.operators.sampling import sample_exactly
from gridtally.operators.sets import except_distinct
from gridtally.operators.skew import LARGE_GROUP_SETTING
from gridtally.operators.upsert import (
    latest_rows,
    merge_latest_values,
    drop_merge_metadata,
)
from tests.comparing import collect_rows
from tests.made_up import INVALID_TIMESTAMP_STRINGS, at, frame

hypothesis_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
small_or_null = st.none() | st.integers(0, 2)

CHANGES_SCHEMA = "key int, sequence int, id int, type string, value double"
# An insert, a tie, a correction, a row that is the latest for one channel only, a stale row, a null
# and a replay.
SINGLE_KEY_CHANGES = [
    (1, 10, 1, "A", 1.0),
    (1, 10, 2, "B", 2.0),
    (1, 30, 3, "B", 3.0),
    (1, 20, 4, "A", 4.0),
    (1, 5, 5, "B", 5.0),
    (1, 40, 6, "C", None),
    (1, 30, 3, "B", 3.0),
]


class TestUpsert:
    @pytest.mark.parametrize("rows", [SINGLE_KEY_CHANGES, SINGLE_KEY_CHANGES[::-1]])
    def test_keeps_latest_value_per_column_across_batches(self, spark, rows):
        state = None
        for batch in (rows[:3], rows[3:4], rows[4:]):
            changes = spread_to_columns(
                frame(spark, batch, CHANGES_SCHEMA),
                "type",
                "value",
                {"A": "a", "B": "b"},
            )
            combined = (
                state.unionByName(changes, allowMissingColumns=True)
                if state
                else changes
            )
            state = merge_latest_values(combined, ["key"], ["sequence", "id"])
        assert collect_rows(drop_merge_metadata(state)) == [
            (1, 40, 6, "C", 3.0, 4.0, 3.0)
        ]

    def test_latest_rows_allows_null_overwrite(self, spark):
        latest = latest_rows(
            frame(spark, SINGLE_KEY_CHANGES, CHANGES_SCHEMA), ["key"], ["sequence"]
        )
        assert collect_rows(latest) == [(1, 40, 6, "C", None)]

    @hypothesis_settings
    @given(
        rows=st.lists(
            st.tuples(
                st.integers(0, 5), st.integers(0, 3), small_or_null, small_or_null
            ),
            min_size=40,
        ),
        split=st.integers(5, 35),
    )
    def test_merge_is_invariant_to_batching_and_replay(self, spark, rows, split):
        def merge(changes):
            return merge_latest_values(changes, ["key"], ["sequence"])

        schema = "key int, sequence int, a int, b int"
        state = merge(frame(spark, rows[split:], schema))
        replayed = frame(spark, rows[: split + 5], schema)
        incremental = merge(state.unionByName(replayed, allowMissingColumns=True))
        assert collect_rows(incremental) == collect_rows(
            merge(frame(spark, rows, schema))
        )


class TestChanges:
    SCHEMA = "key string, value int"

    def test_except_distinct_deduplicates_and_is_null_safe(self, spark):
        df = frame(spark, [(1,), (1,), (2,), (None,)], "n int")
        assert collect_rows(
            except_distinct(df, frame(spark, [(2,), (None,)], "n int"))
        ) == [(1,)]


class TestIntervals:
    def test_join_is_half_open_and_keeps_gaps_and_overlaps(self, spark, any_group_size):
        spans = [(1, 6, 12, "N"), (1, 12, 18, "S"), (1, 11, 13, "W"), (1, 30, 31, "E")]
        spans += [
            (1, 7, None, "open"),
            (1, 9, 3, "inverted"),
            (2, 0, 9, "other"),
            (None, 0, 9, ""),
        ]
        points = [(1, 5), (1, 6), (1, 12), (1, 18), (2, 1), (None, 6)]
        facts = frame(spark, points, "key int, t int")
        intervals = frame(spark, spans, "key bigint, low int, high int, label string")
        assert collect_rows(
            interval_join(facts, intervals, ["key"], "t", "low", "high")
        ) == [
            (1, 5, None),
            (1, 6, "N"),
            (1, 12, "S"),
            (1, 12, "W"),
            (1, 18, None),
            (2, 1, "other"),
            (None, 6, None),
        ]

    def test_join_requires_equality_key(self, spark):
        with pytest.raises(ValueError, match="equality key"):
            interval_join(spark.range(1), spark.range(1), [], "id", "id", "id")


class TestOrdered:
    SCHEMA = "key int, place int, value int"

    @pytest.fixture(params=[1_000_000, 40, 3])
    def groups(self, request, configure):
        """Return rows by key, with large groups set to be unsliced, sliced, or sliced per row."""
        configure({LARGE_GROUP_SETTING: str(request.param)})
        rng = random.Random(0)
        run_lengths = [rng.choice([1, 1, 1, 2, 2, 3, 25]) for _ in range(200)]
        values = [
            value
            for n in run_lengths
            for value in [rng.choice([None, *range(n + 1)])] * n
        ]
        sizes = {0: 400, 1: 1, 2: 30, None: 90}
        return [
            [(key, i, values[size + i]) for i in range(size)]
            for key, size in sizes.items()
        ]

    def test_running_aggregates(self, spark, groups):
        def agg(func, rows):
            values = [value for *_, value in rows if value is not None]
            return func(values) if values else None

        result = with_running(
            frame(spark, list(chain(*groups)), self.SCHEMA),
            ["key"],
            ["place"],
            before=RunningAggregate(F.max, "value", "before"),
            through=RunningAggregate(F.sum, "value", "through"),
            after=RunningAggregate(F.min, "value", "after"),
            whole=RunningAggregate(F.sum, "value", "whole"),
        )
        assert collect_rows(result) == [
            (
                *row,
                agg(max, group[:i]),
                agg(sum, group[: i + 1]),
                agg(min, group[i + 1 :]),
                agg(sum, group),
            )
            for group in groups
            for i, row in enumerate(group)
        ]

    def test_finds_runs_of_equal_values(self, spark, groups):
        runs = [
            list(run)
            for group in groups
            for _, run in groupby(group, lambda row: row[2])
        ]
        df = frame(spark, list(chain(*groups)), self.SCHEMA)
        result = find_equal_value_runs(df, ["key"], "place", "value", min_rows=2)
        assert collect_rows(
            result, "key", "run_start", "value", "run_end", "run_rows"
        ) == [(*run[0], run[-1][1], len(run)) for run in runs if len(run) >= 2]

    def test_percentiles_use_nearest_rank_method(self, spark, any_group_size):
        rows = [
            (1, position, value)
            for position, value in enumerate([*range(1, 19), 18, 30])
        ]
        df = frame(spark, [*rows, (2, 0, 7)], self.SCHEMA)
        result = exact_percentiles(df, ["key"], ["place"], "value", [5, 6, 50, 95, 100])
        assert sorted(result.collect()) == [
            (1, 20, [1, 2, 10, 18, 30]),
            (2, 1, [7] * 5),
        ]


class TestSlots:
    @hypothesis_settings
    @given(missing=st.sets(st.integers(-100, 100), min_size=15))
    def test_ranges_and_counts_across_bitmap_word_boundaries(self, spark, missing):
        occupied = sorted(set(range(-150, 150)) - missing)
        df = frame(spark, [(1, slot) for slot in occupied * 2], "key int, slot bigint")
        runs = [
            list(run)
            for _, run in groupby(occupied, lambda slot: slot - occupied.index(slot))
        ]
        ranges = slots.find_occupied_ranges(df, ["key"], col("slot"))
        assert collect_rows(ranges) == [(1, run[0], run[-1] + 1) for run in runs]

        probe_rows = [
            (key, slot) for key in (1, 2) for slot in (-999, -48, -1, 0, 47, 48, 999)
        ]
        probes = frame(spark, probe_rows, "key int, slot bigint")
        assert collect_rows(slots.with_slots_before(probes, df, ["key"], "slot")) == [
            (key, slot, sum(key == 1 and other < slot for other in occupied))
            for key, slot in probe_rows
        ]


class TestGrids:
    def test_series_include_both_endpoints(self, spark):
        meters = spark.range(100_000, 100_002)
        assert (
            explode_timestamps(meters, "tick", at(), at(hours=12), QUARTER_HOUR).count()
            == 2 * 49
        )
        assert (
            explode_dates(meters, "day", date(2024, 1, 1), date(2025, 1, 1)).count()
            == 2 * 367
        )

    def test_reversed_series_are_empty(self, spark):
        assert explode_timestamps(
            spark.range(2), "tick", at(1), at(), QUARTER_HOUR
        ).isEmpty()
        assert explode_dates(
            spark.range(2), "day", date(2025, 1, 1), date(2024, 1, 1)
        ).isEmpty()

    @pytest.mark.parametrize(
        "stop, count", [(utc(2025, 1, 1), 5), (utc(2024, 12, 26), 4)]
    )
    def test_last_period_is_not_truncated(self, spark, stop, count):
        start, duration = utc(2024, 1, 1), 90 * DAY
        periods = explode_periods(spark.range(1), ("a", "b"), start, stop, duration)
        expected = [
            (start + n * duration, start + (n + 1) * duration) for n in range(count)
        ]
        assert collect_rows(periods, "a", "b") == expected


class TestFunctions:
    def test_date_and_hour_are_utc(self, spark):
        timestamps = [
            utc(1969, 12, 31, 23, 59),
            utc(2024, 2, 29, 23, 45),
            utc(2024, 3, 1),
        ]
        df = frame(spark, [(ts,) for ts in timestamps], "t timestamp")
        result = df.select(utc_date("t").alias("day"), utc_hour("t").alias("hour"))
        assert collect_rows(result) == [(ts.date(), ts.hour) for ts in timestamps]

    def test_parses_only_valid_timestamps(self, spark):
        valid = {
            " 2024-02-29  ": utc(2024, 2, 29),
            "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        }
        df = frame(
            spark,
            [(text,) for text in (*valid, *INVALID_TIMESTAMP_STRINGS)],
            "text string",
        )
        parsed = dict(collect_rows(df.withColumn("instant", parse_utc("text"))))
        assert parsed == {**valid, **dict.fromkeys(INVALID_TIMESTAMP_STRINGS)}

    def test_random_values_are_uniform_and_within_bounds(self, spark):
        samples = spark.range(6_000).select(
            uniform(1, "id", low=10, high=500),
            uniform_int(2, "id", low=1, high=4),
            uniform_choice("AB", 3, "id"),
        )
        doubles, integers, labels = zip(*samples.collect(), strict=True)
        assert 10 <= min(doubles) < 11 and 499 < max(doubles) < 500
        assert Counter(integers) == pytest.approx(
            {1: 2_000, 2: 2_000, 3: 2_000}, rel=0.1
        )
        assert Counter(labels) == pytest.approx({"A": 3_000, "B": 3_000}, rel=0.1)

    def test_sample_depends_on_seed_not_partitioning(self, spark):
        def sample(num_partitions, seed):
            df = spark.range(500, numPartitions=num_partitions)
            return collect_rows(sample_exactly(df, 20, ["id"], seed), "id")

        assert len(sample(1, 5)) == 20
        assert sample(1, 5) == sample(7, 5) != sample(7, 6)

    @pytest.mark.parametrize("row_estimate", [50_000, 10**9])
    def test_sample_is_independent_of_row_estimate(self, spark, row_estimate):
        df = spark.range(50_000)
        with_estimate = sample_exactly(df, 20, ["id"], 5, row_estimate)
        assert collect_rows(with_estimate) == collect_rows(
            sample_exactly(df, 20, ["id"], 5)
        )
