"""Small synthetic input tables that cover edge cases for the tests."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.time import DAY, HOUR, QUARTER_HOUR, utc
from gridtally.sources.schemas import FEEDS, SCHEMAS

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = utc(2024, 2, 28)

HOT_METER = 10
METER_IDS = (-(2**61), -1, 0, 1, HOT_METER, 11, 12, 13, 15, 2**61)

# Regions that differ only in case, padding or Unicode form; the last two sort differently by code
# point than by UTF-16 unit.
REGIONS = (
    "North",
    "North",
    "North",
    "north",
    "North ",
    "",
    "é",
    "é",
    "Ａ",
    "\U0001f50c",
)
# Valid channel names, followed by deliberately corrupted ones.
TYPES = ("A", "B", "C", "D") * 5 + (
    "a",
    " A",
    "E",
    "",
    "Ａ",
    "\U0001f50c",
    "fault " * 300,
)
# Valid time zones, followed by names that are not in the IANA database.
TIME_ZONES = (
    "Asia/Kathmandu",
    "America/St_Johns",
    "Asia/Almaty",
    "EST",
    "+01:00",
    "PST",
    "utc",
    "",
)
# Deliberately malformed time bounds.
INVALID_TIMESTAMP_STRINGS = (
    "",
    "last week",
    "2024-3-1",
    "2023-02-29",
    "0000-01-01",
    "2024-02-28 24:00:00",
    "2024-02-28 10:00:60",
    "2024-02-28T10:00:00",
    "2024-02-28 10:00",
    "2024-02-28\n",
    "\t2024-02-28",
    "２０２４-02-28",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<int>": pa.list_(pa.int32()),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(days: float = 0, hours: float = 0, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from `BASE_TIMESTAMP`."""
    return BASE_TIMESTAMP + timedelta(days=days, hours=hours, minutes=minutes)


def date_at(days: int) -> date:
    return at(days).date()


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_file(data_dir: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to an input table, with its columns in reverse order."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(rows, SCHEMAS[table_name])
    pq.write_table(
        table.select(table.column_names[::-1]), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path | str, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table; those missing from `tables` are written empty."""
    for name in SCHEMAS:
        append_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables with many ties, duplicates, nulls, overlaps and non-finite values."""
    rng = random.Random(seed)
    snapshots = _generate_topology_snapshots(rng)
    current_topology = snapshots.pop()
    deliveries = _generate_deliveries(rng)
    snapshot_ids = (-2, 1, 4, 5, 9)
    snapshot_rows = [
        (*row, n)
        for n, rows in zip(snapshot_ids, snapshots, strict=True)
        for row in rows
    ]
    updates = [_inject_nulls(rng, _generate_factor(rng), 0.1) for _ in range(60)]
    updates += [(HOT_METER, rng.choice([1, 2, None]), date_at(0)) for _ in range(12)]
    visits = [
        (rng.choice(METER_IDS), date_at(rng.randrange(8)), rng.random() < 0.3)
        for _ in range(60)
    ]
    return {
        **{
            name: _add_duplicates(rng, rng.sample(deliveries, 1_800))
            for name in FEEDS.values()
        },
        "meter_voltage": _add_duplicates(
            rng, [_inject_nulls(rng, _generate_factor(rng), 0.05) for _ in range(170)]
        ),
        "voltage_updates": _add_ids_and_duplicates(rng, updates),
        "meter_topology": current_topology,
        # Snapshot 0 has no valid rows.
        "topology_snapshots": [*snapshot_rows, (None, None, None, None, None, 0)],
        "topology_cuts": _add_ids_and_duplicates(
            rng, _generate_cuts(rng, current_topology)
        ),
        "reread_requests": _add_ids_and_duplicates(
            rng, [_generate_request(rng) for _ in range(150)]
        ),
        "meter_inspections": [
            (i, *_inject_nulls(rng, row, 0.1)) for i, row in enumerate(visits)
        ],
        "tariffs": _add_ids_and_duplicates(
            rng, [_generate_tariff(rng) for _ in range(40)]
        ),
        "region_time_zones": _add_ids_and_duplicates(
            rng,
            [
                _inject_nulls(rng, (rng.choice(REGIONS), zone), 0.1)
                for zone in TIME_ZONES[::-1] * 2
            ],
        ),
    }


def _inject_nulls(rng: random.Random, row: tuple, null_rate: float) -> tuple:
    return tuple(None if rng.random() < null_rate else value for value in row)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _add_ids_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return _add_duplicates(rng, [(3 * i - 20, *row) for i, row in enumerate(rows)])


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    readings = [
        (meter, start + tick * QUARTER_HOUR)
        for meter in METER_IDS[1:]
        for start in (at(0, 22), at(1, 22), at(7, 22))
        for tick in range(16)
        if rng.random() < 0.75
    ]
    readings += [(HOT_METER, at(0, 22) + rng.random() * 3 * HOUR) for _ in range(250)]
    readings += [(12, at(0, 22, 7 + 15 * tick)) for tick in range(10)]
    readings += [(1, utc(1969, 12, 31, 23, minute)) for minute in (0, 30, 52)]
    readings += [(1, utc(1970, 1, 1, 0, 15)), (13, utc(2031, 7, 19)), (15, at(11, 5.5))]

    rows = []
    for meter, timestamp in readings:
        for _ in range(rng.choice([1, 2, 4, 9])):
            is_stuck = (
                meter in (HOT_METER, 11)
                and timestamp.hour == 23
                and rng.random() < 0.97
            )
            edge_value = rng.choice(
                [NAN, INF, -INF, 0.0, -0.0, -3.25, 9_999.75, 10.0, 500.0]
            )
            is_edge_case = rng.random() < (
                0.1 if meter in (0, HOT_METER) and timestamp < at(1) else 0
            )
            value = (
                77.5
                if is_stuck
                else edge_value if is_edge_case else rng.randrange(40, 2_000) / 4
            )
            start = max(
                timestamp.replace(minute=0, second=0, microsecond=0), BASE_TIMESTAMP
            )
            delay = rng.choice([-1, 2, 2, 2, 2, 3, 26, 27, 74, 176]) * HOUR
            row = (
                meter,
                timestamp,
                value,
                rng.choice(TYPES),
                min(start + delay, at(14)),
            )
            rows.append(_inject_nulls(rng, row, 0.04))
    return rows


def _generate_factor(rng: random.Random) -> tuple:
    days = rng.choice([-60, -28, -27, 0, 0, 1, 1, 2, 2, 3, 7, 8, 32, 33])
    return (
        rng.choice((*METER_IDS, 99)),
        rng.choice([0, 1, 2, 2, 2, 3, 40, -1]),
        date_at(days),
    )


def _generate_interval(rng: random.Random) -> tuple:
    start = at(
        rng.choice([-200, -58, -30, -30, 0, 1, 1, 2, 8]), rng.choice([0, 0, -1, 0.1])
    )
    end = start + rng.choice(
        [-DAY, 0 * DAY, HOUR, DAY, DAY, 7 * DAY, 90 * DAY, 900 * DAY]
    )
    meter = rng.choice((*METER_IDS[:-1], HOT_METER, HOT_METER, HOT_METER, 14))
    return _inject_nulls(
        rng, (meter, start, end, rng.choice(REGIONS), at(rng.randrange(3))), 0.05
    )


def _generate_topology_snapshots(rng: random.Random) -> list[list[tuple]]:
    rows = [_generate_interval(rng) for _ in range(50)]
    rows += [(meter, at(-5), at(20), "North", at(0)) for meter in METER_IDS[2:7]]
    snapshots = [rows]
    for _ in range(5):
        rows = [_generate_interval(rng), rng.choice(snapshots[0])]
        for meter, start, end, region, written_at in dict.fromkeys(snapshots[-1]):
            draw = rng.random()
            if draw < 0.2 and start and end:
                midpoint = start + (end - start) / 2
                rows.append((meter, start, midpoint, region, written_at))
                rows.append((meter, midpoint, end, rng.choice(REGIONS), written_at))
            elif draw < 0.3:
                rows.append((meter, start, end, *_generate_interval(rng)[3:]))
            if 0.27 < draw < 0.88:
                rows.append((meter, start, end, region, written_at))
        snapshots.append(_add_duplicates(rng, rows))
    return snapshots


def _generate_cuts(rng: random.Random, topology: list[tuple]) -> list[tuple]:
    interval_keys = [row[:3] for row in topology if None not in row[:3]]
    requests = []
    for _ in range(150):
        meter, start, end = rng.choice(
            interval_keys[-3:] if rng.random() < 0.8 else interval_keys
        )
        cut = start + (end - start) * rng.choice([0, 0.25, 0.25, 0.5, 0.5, 0.5, 0.5, 2])
        if start < cut < end:
            interval_keys += [(meter, start, cut), (meter, cut, end)]
        regions = rng.choices(REGIONS, k=2)
        request = (
            meter,
            start,
            end,
            cut if rng.random() < 0.9 else None,
            *regions,
            at(9),
            "why",
        )
        requests.append(_inject_nulls(rng, request, 0.02))
    return requests


def _generate_tariff(rng: random.Random) -> tuple:
    weekdays = rng.choices([*range(9), None], k=rng.randrange(9))
    hours = rng.choices([0, 4, 6, 19, 22, 23, 24], k=2)
    validity = date_at(rng.choice([-30_000, 0, 0, 1, 2])), date_at(
        rng.choice([1, 2, 8, 9_000])
    )
    row = (
        rng.choice(["night", "Night", "peak", ""]),
        weekdays,
        *hours,
        rng.randrange(-2, 9) / 8,
    )
    return _inject_nulls(rng, (*row, *validity), 0.1)


def _generate_request(rng: random.Random) -> tuple:
    def format_bound(timestamp: datetime) -> str:
        candidates = [f"{timestamp:%Y-%m-%d %H:%M:%S}"] * 6
        return rng.choice(
            [
                *candidates,
                f"  {timestamp:%Y-%m-%d} ",
                rng.choice(INVALID_TIMESTAMP_STRINGS),
            ]
        )

    start = at(
        rng.choice([0, 0, 1, -20_000]), rng.randrange(20, 25), rng.choice([0, 0, 7, 45])
    )
    end = start + rng.choice(
        [-HOUR, 0 * HOUR, 1.1 * HOUR, 12 * HOUR, 9 * DAY, 30_000 * DAY]
    )
    return _inject_nulls(
        rng,
        (
            rng.choice((*METER_IDS, 12, 1)),
            format_bound(start),
            format_bound(end),
            "why",
        ),
        0.04,
    )
