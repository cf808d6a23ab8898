SELECT meter_id, reading_timestamp, reading_value, reading_type, arrival_timestamp
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY meter_id, reading_timestamp
    ORDER BY arrival_timestamp DESC, reading_value DESC NULLS LAST,
             reading_type DESC NULLS LAST) = 1
