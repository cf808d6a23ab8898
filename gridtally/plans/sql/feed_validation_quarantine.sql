SELECT * FROM (
    SELECT d.*,
           CASE WHEN meter_id IS NULL OR reading_timestamp IS NULL THEN 'null_key'
                WHEN arrival_timestamp IS NULL THEN 'null_arrival'
                WHEN reading_timestamp > arrival_timestamp THEN 'future_reading'
                WHEN reading_type NOT IN ('A', 'B', 'C', 'D') THEN 'unknown_type'
                WHEN reading_value < 10 OR reading_value > 500 OR isnan(reading_value)
                    THEN 'out_of_range'
                WHEN NOT EXISTS (SELECT 1 FROM meter_topology t WHERE t.meter_id = d.meter_id)
                    THEN 'unknown_meter'
           END AS reason
    FROM deliveries d)
WHERE reason IS NOT NULL
