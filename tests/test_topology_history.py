"""Test chained interval splits and interval lineage against brute-force implementations."""

import pytest

from gridtally import queries
from gridtally.functions.time import DAY
from tests.comparing import assert_same_rows
from tests.made_up import make_arrow_table, at, generate_edge_case_tables, write_tables

INTERVAL_SCHEMA = (
    "meter_id bigint, starting_timestamp timestamp, ending_timestamp timestamp"
)


def brute_force_replay_cuts(topology, cuts):
    def recency_key(row):
        return [(value is not None, value) for value in (row[4], row[3])]

    regions = {
        row[:3]: row[3]
        for row in sorted(topology, key=recency_key)
        if None not in row[:3]
    }
    intervals = [(*key, region, 0, None) for key, region in regions.items()]
    for cut_id, meter, start, end, cut_ts, left_region, right_region, *_ in sorted(
        set(cuts)
    ):
        if (
            None in (meter, start, end)
            or not start < (cut_ts := cut_ts or start + 2 * DAY) < end
        ):
            continue
        for interval in [row for row in intervals if row[:3] == (meter, start, end)]:
            intervals.remove(interval)
            intervals.append(
                (meter, start, cut_ts, left_region, interval[4] + 1, cut_id)
            )
            intervals.append(
                (meter, cut_ts, end, right_region, interval[4] + 1, cut_id)
            )
    return make_arrow_table(
        intervals, f"{INTERVAL_SCHEMA}, region string, depth int, last_cut_id bigint"
    )


def brute_force_trace_origins(snapshots, current_topology):
    def get_valid_intervals(rows):
        return {row[:3] for row in rows if None not in row[:3] and row[1] < row[2]}

    snapshot_ids = sorted({row[5] for row in snapshots})
    versions = [
        get_valid_intervals(row for row in snapshots if row[5] == n)
        for n in snapshot_ids
    ]
    versions.append(get_valid_intervals(current_topology))
    snapshot_ids.append(max(snapshot_ids, default=0) + 1)
    lineage_rows = []
    for interval in versions[-1]:
        (meter, start, end), idx, reshape_count = interval, len(versions) - 1, 0
        while idx > 0:
            if (meter, start, end) not in versions[idx - 1]:
                removed = [
                    row for row in versions[idx - 1] - versions[idx] if row[0] == meter
                ]
                enclosing = [
                    (e - s, s, e) for _, s, e in removed if s <= start and end <= e
                ]
                if not enclosing:
                    break
                _, start, end = min(enclosing)
                reshape_count += 1
            idx -= 1
        lineage_rows.append((*interval, snapshot_ids[idx], start, end, reshape_count))
    origin_schema = "origin_snapshot int, origin_start timestamp, origin_end timestamp, reshapings int"
    return make_arrow_table(lineage_rows, f"{INTERVAL_SCHEMA}, {origin_schema}")


def test_lineage_matches_brute_force_on_edge_cases(spark, odd_dir, any_group_size):
    tables = generate_edge_case_tables(seed=1)
    expected = brute_force_trace_origins(
        tables["topology_snapshots"], tables["meter_topology"]
    )
    assert max(expected["reshapings"].to_pylist()) >= 2
    assert_same_rows(queries.interval_lineage(spark, odd_dir), expected)


@pytest.mark.parametrize("copies", [0, 1, 4, 17])
def test_lineage_traces_interval_reshaped_in_every_snapshot(spark, tmp_path, copies):
    snapshots = [(1, at(n), at(99), "North", at(), n) for n in range(copies)]
    current_topology = [(1, at(50), at(99), "North", at())]
    data_dir = write_tables(
        tmp_path, {"topology_snapshots": snapshots, "meter_topology": current_topology}
    )
    expected = brute_force_trace_origins(snapshots, current_topology)
    assert_same_rows(queries.interval_lineage(spark, data_dir), expected)
