WITH alerts AS (
    SELECT DISTINCT meter_id, reading_timestamp, arrival_timestamp, reading_value,
           voltage_multiplier, reading_value * voltage_multiplier AS scaled_value
    FROM usable
    JOIN (SELECT meter_id, reading_date, max(voltage_multiplier) AS voltage_multiplier
          FROM meter_voltage GROUP BY meter_id, reading_date) USING (meter_id, reading_date)
    WHERE isfinite(scaled_value) AND scaled_value > 1000
)
SELECT *, (SELECT region FROM meter_topology t
           WHERE t.meter_id = a.meter_id
             AND starting_timestamp <= reading_timestamp AND reading_timestamp < ending_timestamp
           ORDER BY update_timestamp DESC NULLS LAST, region DESC NULLS LAST LIMIT 1) AS region
FROM alerts a
