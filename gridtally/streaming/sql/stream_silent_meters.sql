WITH trusted AS (
    SELECT *, max(reading_timestamp) OVER (PARTITION BY meter_id) AS last_reading
    FROM usable WHERE reading_timestamp <= arrival_timestamp
), newest AS (
    SELECT meter_id, last_reading,
           arg_max(reading_value, (arrival_timestamp, reading_value))
               FILTER (reading_timestamp = last_reading) AS latest_value,
           max(arrival_timestamp) AS last_arrival
    FROM trusted GROUP BY meter_id, last_reading
)
SELECT *, coalesce(last_reading < max(last_reading) OVER () - INTERVAL 12 HOUR, true) AS is_silent
FROM (SELECT DISTINCT meter_id FROM meter_topology WHERE meter_id IS NOT NULL)
LEFT JOIN newest USING (meter_id)
