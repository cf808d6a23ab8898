"""Declared schemas of the input tables. All columns are nullable, and no keys are enforced."""

FEEDS = {1: "iot_source_1", 2: "iot_source_2", 3: "iot_source_3"}

DELIVERY_COLUMNS = (
    "meter_id",
    "reading_timestamp",
    "reading_value",
    "reading_type",
    "arrival_timestamp",
)

DELIVERIES_SCHEMA = (
    "meter_id bigint, reading_timestamp timestamp, reading_value double, reading_type string, "
    "arrival_timestamp timestamp"
)
FACTORS_SCHEMA = "meter_id bigint, voltage_multiplier int, reading_date date"
TOPOLOGY_SCHEMA = (
    "meter_id bigint, starting_timestamp timestamp, ending_timestamp timestamp, region string, "
    "update_timestamp timestamp"
)

SCHEMAS = {
    **dict.fromkeys(FEEDS.values(), DELIVERIES_SCHEMA),
    "meter_voltage": FACTORS_SCHEMA,
    "voltage_updates": f"update_id bigint, {FACTORS_SCHEMA}",
    "meter_topology": TOPOLOGY_SCHEMA,
    "topology_snapshots": f"{TOPOLOGY_SCHEMA}, snapshot_no int",
    "topology_cuts": (
        "cut_id bigint, meter_id bigint, starting_timestamp timestamp, ending_timestamp timestamp, "
        "cut_timestamp timestamp, first_region string, second_region string, "
        "requested_at timestamp, remark string"
    ),
    "reread_requests": (
        "request_id bigint, meter_id bigint, from_text string, to_text string, remark string"
    ),
    "meter_inspections": (
        "inspection_id bigint, meter_id bigint, inspection_date date, faulty boolean"
    ),
    "tariffs": (
        "tariff_id bigint, band string, weekdays array<int>, from_hour int, to_hour int, "
        "price double, valid_from date, valid_to date"
    ),
    "region_time_zones": "entry_id bigint, region string, time_zone string",
}
