SELECT reading_date, reading_hour, reading_timestamp, meter_id, reading_value FROM readings
