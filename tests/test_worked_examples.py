"""Test report boundary conditions and tie-breaking on small inputs with hand-computed results."""

import pytest

from gridtally import queries
from gridtally.functions.time import QUARTER_HOUR, utc
from tests.comparing import collect_rows
from tests.made_up import at, date_at, write_tables


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **tables: collect_rows(
        query(spark, write_tables(tmp_path, tables))
    )


def sent(meter, event_time, value=20.0, arrival=at(1), channel="A"):
    return meter, event_time, value, channel, arrival


def test_outage_requires_two_silent_meters_and_one_third_of_region(
    result_of, any_group_size
):
    missing_slots_by_meter = {
        1: {1, 2, 4, 6},
        2: {1, 6},
        3: {2},
        4: {2},
        5: (),
        6: (),
        7: range(6),
    }
    feed = [
        sent(meter, at(minutes=14) + slot * QUARTER_HOUR, value=None)
        for meter, missing_slots in missing_slots_by_meter.items()
        for slot in range(8)
        if slot not in missing_slots
    ]
    topology = [
        (meter, at(), at(1), "North", None) for meter in [1, *missing_slots_by_meter]
    ]
    # Meter 2 joins East one minute into its first missing slot and leaves during its second.
    topology += [
        (1, at(), at(1), "East", None),
        (2, at(minutes=16), at(minutes=91), "East", None),
    ]
    events = result_of(
        queries.regional_outage_events, iot_source_1=feed, meter_topology=topology
    )
    assert events == [
        ("East", at(minutes=90), at(minutes=105), 2, 2),
        ("North", at(minutes=15), at(minutes=45), 3, 4),
    ]


def test_upsert_metrics_count_each_reading_once_per_batch(result_of):
    batch_1 = [sent(1, at(0)), sent(1, at(0)), sent(2, at(-1), None), sent(None, at(0))]
    batch_2 = [sent(1, at(0), value, at(2), "B") for value in (19.0, 20.0)]
    batch_2 += [sent(2, at(-1), 5.0, at(2)), sent(3, at(-1), 5.0, at(2))]
    batch_3 = [sent(1, at(0), None, at(3))]
    feeds = {"iot_source_1": batch_1 + batch_3, "iot_source_2": batch_2}
    assert result_of(queries.batch_upsert_metrics, **feeds) == [
        (at(1), 3, 2, 0, 0, 2),
        (at(2), 4, 1, 1, 1, 1),
        (at(3), 1, 0, 0, 1, 0),
    ]


def test_daily_totals_include_readings_arriving_exactly_at_cutoff(result_of):
    feed = [
        sent(1, at(0, 5), 10.0, at(1, 1)),
        sent(1, at(0, 5), 20.0, at(4)),
        sent(1, at(0, 5), 10.0, at(4, 0, 1)),
        sent(1, at(0, 6), 300.0, at(1, 1, 1)),
        sent(2, at(0, 6), None),
    ]
    assert result_of(queries.daily_totals_as_known, iot_source_3=feed) == [
        (1, date_at(0), 10, 320, 310, 1),
        (2, date_at(0), None, None, None, 0),
    ]


def test_peak_shares_use_earliest_peak_when_rounded_totals_tie(result_of):
    feed = [
        sent(1, at(), 15.0),
        sent(2, at(minutes=14), 5.0),
        sent(1, at(minutes=15), 20.002),
    ]
    feed += [sent(3, at(), 0.0), sent(4, at(), 99.0), sent(5, at(), 99.0)]
    regions = {1: "North", 2: "North", 3: "South", 4: "North", 5: None}
    assert result_of(
        queries.coincident_peak_shares,
        iot_source_1=feed,
        meter_voltage=[(meter, 2, date_at(0)) for meter in (1, 2, 3, 5)],
        meter_topology=[
            (meter, at(), at(1), region, None) for meter, region in regions.items()
        ],
    ) == [
        ("North", 1, at(), 40, 30, 0.75),
        ("North", 2, at(), 40, 10, 0.25),
        ("South", 3, at(), 0, 0, None),
    ]


def test_timeline_repair_keeps_latest_write_and_merges_adjacent_intervals(result_of):
    topology = [
        (1, at(0), at(4), "A", at(1)),
        (1, at(1), at(2), "B", at(1)),
        (1, at(3), at(5), "Z", None),
        (1, at(5), at(6), "Z", at(0)),
        (1, at(7), at(8), None, at(2)),
        (1, at(7), at(8), "Z", at(1)),
        (1, at(8), at(9), None, None),
        (1, at(9), at(9), "empty", at(3)),
    ]
    assert result_of(queries.topology_timeline_repair, meter_topology=topology) == [
        (1, at(0), at(1), "A"),
        (1, at(1), at(2), "B"),
        (1, at(2), at(4), "A"),
        (1, at(4), at(6), "Z"),
        (1, at(7), at(9), None),
    ]


def test_confirmation_window_includes_exactly_one_day_before_and_after(result_of):
    arrivals = [at(1, 0, -1), at(1), at(3), at(3), at(3, 0, 1)]
    assert result_of(
        queries.stream_feed_confirmation,
        iot_source_1=[sent(1, at(), None, arrival) for arrival in arrivals],
        iot_source_2=[sent(meter, at(), arrival=at(2)) for meter in (1, 1, 2)],
    ) == [(1, at(), at(2), 2, at(1)), (2, at(), at(2), 0, None)]


def test_bill_uses_local_time_across_utc_offset_change(result_of):
    # Almaty went from UTC+6 to UTC+5 at 18:00 UTC on Thursday, 29 February 2024.
    event_times = [utc(2024, 2, 29, hour, 30) for hour in (15, 17, 18, 19)]
    february = utc(2024, 2, 1).date()
    march = utc(2024, 3, 1).date()
    assert result_of(
        queries.time_of_use_bill,
        iot_source_1=[sent(1, event_time, 10.0) for event_time in event_times],
        iot_source_2=[sent(2, event_times[3], 10.0)],
        meter_voltage=[(1, 2, date_at(1))],
        meter_topology=[(1, at(), at(9), "East", None), (2, at(), at(9), "West", None)],
        region_time_zones=[
            (1, "East", "UTC"),
            (2, "East", "Asia/Almaty"),
            (3, "West", "+06:00"),
        ],
        tariffs=[
            (1, "day", [4], 0, 24, 1.0, february, None),
            (2, "night", [4, 5], 22, 6, 0.5, february, march),
            (3, "never", [4, 5], 23, 23, 9.0, february, None),
        ],
    ) == [
        (1, february, "day", 1, 0, 20, 20),
        (1, february, "night", 2, 0, 40, 20),
        (1, march, None, 1, 1, 20, None),
        (2, february, "day", 1, 1, None, None),
    ]
