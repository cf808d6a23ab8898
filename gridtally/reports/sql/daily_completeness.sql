SELECT meter_id, reading_date, count(*) AS readings,
       count(*) FILTER (epoch_us(reading_timestamp) % 900000000 <> 0) AS off_tick_readings,
       count(reading_type_a + reading_type_b + reading_type_c + reading_type_d)
           AS four_channel_readings,
       count(DISTINCT time_bucket(INTERVAL 15 MINUTE, reading_timestamp))
           FILTER (reading_value IS NOT NULL) AS slots_filled,
       slots_filled / 96 AS completeness
FROM readings GROUP BY meter_id, reading_date
