SELECT meter_id, reading_date, voltage_multiplier, update_id AS last_update_id
FROM (SELECT * FROM meter_voltage UNION ALL BY NAME SELECT * FROM voltage_updates)
WHERE meter_id IS NOT NULL AND reading_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY meter_id, reading_date
    ORDER BY update_id DESC NULLS LAST, voltage_multiplier DESC NULLS LAST) = 1
