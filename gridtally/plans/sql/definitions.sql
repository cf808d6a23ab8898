WITH deliveries AS (
    SELECT 1 AS feed, * FROM iot_source_1
    UNION ALL BY NAME SELECT 2 AS feed, * FROM iot_source_2
    UNION ALL BY NAME SELECT 3 AS feed, * FROM iot_source_3
), shaped AS (
    SELECT *,
           CASE reading_type WHEN 'A' THEN reading_value END AS reading_type_a,
           CASE reading_type WHEN 'B' THEN reading_value END AS reading_type_b,
           CASE reading_type WHEN 'C' THEN reading_value END AS reading_type_c,
           CASE reading_type WHEN 'D' THEN reading_value END AS reading_type_d,
           reading_timestamp::DATE AS reading_date,
           hour(reading_timestamp)::INT AS reading_hour
    FROM deliveries
), usable AS (
    SELECT * FROM shaped
    WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL AND arrival_timestamp IS NOT NULL
), readings AS (
    -- arg_max passes over the rows in which its first argument is null.
    SELECT meter_id, reading_timestamp,
           arg_max(reading_value, (arrival_timestamp, reading_value)) AS reading_value,
           arg_max(reading_type, (arrival_timestamp, reading_type)) AS reading_type,
           max(arrival_timestamp) AS arrival_timestamp,
           arg_max(reading_type_a, (arrival_timestamp, reading_value)) AS reading_type_a,
           arg_max(reading_type_b, (arrival_timestamp, reading_value)) AS reading_type_b,
           arg_max(reading_type_c, (arrival_timestamp, reading_value)) AS reading_type_c,
           arg_max(reading_type_d, (arrival_timestamp, reading_value)) AS reading_type_d,
           reading_date, reading_hour
    FROM usable
    GROUP BY meter_id, reading_timestamp, reading_date, reading_hour
), copy_numbers AS (
    SELECT snapshot_no,
           lag(snapshot_no) OVER (ORDER BY snapshot_no) AS previous_no,
           lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_no
    FROM (SELECT snapshot_no FROM topology_snapshots
          UNION SELECT coalesce(max(snapshot_no), 0) + 1 FROM topology_snapshots)
), copies AS (
    SELECT *
    FROM (SELECT * FROM topology_snapshots
          UNION ALL BY NAME
          SELECT *, (SELECT max(snapshot_no) FROM copy_numbers) AS snapshot_no FROM meter_topology)
    JOIN copy_numbers USING (snapshot_no)
    WHERE meter_id IS NOT NULL AND starting_timestamp IS NOT NULL AND ending_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_no, meter_id, starting_timestamp, ending_timestamp
        ORDER BY update_timestamp DESC NULLS LAST, region DESC NULLS LAST) = 1
), intervals AS (
    SELECT * FROM meter_topology
    WHERE meter_id IS NOT NULL AND starting_timestamp IS NOT NULL AND ending_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, starting_timestamp, ending_timestamp
        ORDER BY update_timestamp DESC NULLS LAST, region DESC NULLS LAST) = 1
), scaled AS (
    SELECT r.*, v.voltage_multiplier,
           reading_value * voltage_multiplier AS reading_value_multiplier,
           reading_value * 3 AS reading_value_3
    FROM readings r LEFT JOIN meter_voltage v USING (meter_id, reading_date)
), enriched AS (
    SELECT r.*, i.region, i.update_timestamp
    FROM scaled r
    LEFT JOIN intervals i ON i.meter_id = r.meter_id
     AND starting_timestamp <= reading_timestamp AND reading_timestamp < ending_timestamp
), merged_factors AS (
    SELECT v.meter_id,
           if(u.update_id IS NULL, v.voltage_multiplier, u.voltage_multiplier)
               AS voltage_multiplier,
           v.reading_date
    FROM meter_voltage v
    LEFT JOIN (SELECT * FROM voltage_updates
               QUALIFY row_number() OVER (
                   PARTITION BY meter_id, reading_date ORDER BY update_id DESC) = 1) u
    USING (meter_id, reading_date)
), valid_cuts AS (
    SELECT DISTINCT *, coalesce(cut_timestamp, starting_timestamp + INTERVAL 48 HOUR) AS cut
    FROM topology_cuts
    WHERE starting_timestamp < cut AND cut < ending_timestamp
), oldest_cuts AS (
    SELECT * FROM valid_cuts SEMI JOIN meter_topology
    USING (meter_id, starting_timestamp, ending_timestamp)
    QUALIFY cut_id = min(cut_id) OVER (PARTITION BY meter_id, starting_timestamp, ending_timestamp)
), cut_topology AS (
    SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
    FROM meter_topology ANTI JOIN oldest_cuts USING (meter_id, starting_timestamp, ending_timestamp)
    UNION SELECT meter_id, starting_timestamp, cut, first_region, requested_at FROM oldest_cuts
    UNION SELECT meter_id, cut, ending_timestamp, second_region, requested_at FROM oldest_cuts
), typed_instants AS (
    SELECT typed, try_cast(trim(typed, ' ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS instant
    FROM (SELECT from_text AS typed FROM reread_requests UNION SELECT to_text FROM reread_requests)
    WHERE regexp_full_match(typed, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
      AND trim(typed, ' ') NOT LIKE '0000%'
), requests AS (
    SELECT DISTINCT request_id, meter_id, f.instant AS from_timestamp, t.instant AS to_timestamp,
           CASE WHEN f.instant IS NULL OR t.instant IS NULL THEN 'unreadable'
                WHEN f.instant > t.instant THEN 'reversed' ELSE 'ok' END AS status
    FROM reread_requests
    LEFT JOIN typed_instants f ON f.typed = from_text
    LEFT JOIN typed_instants t ON t.typed = to_text
)
