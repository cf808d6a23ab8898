WITH firsts AS (
    SELECT meter_id, reading_timestamp, min(arrival_timestamp) AS first_arrival,
           if(epoch_us(reading_timestamp) % 900000000 = 0, NULL, minute(reading_timestamp) % 15)
               AS past_tick
    FROM usable GROUP BY meter_id, reading_timestamp
), usual AS (
    SELECT meter_id, past_tick::INT AS usual_offset, count(*) AS alike
    FROM firsts WHERE past_tick IS NOT NULL GROUP BY meter_id, past_tick
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY alike DESC, past_tick) = 1
)
SELECT meter_id, count(*) AS readings, count(past_tick) AS off_tick_readings,
       count(*) FILTER (reading_timestamp > first_arrival + INTERVAL 1 DAY) AS readings_far_ahead,
       count(*) FILTER (reading_timestamp < first_arrival - INTERVAL 365 DAY)
           AS readings_far_behind,
       usual_offset AS usual_offset_minutes, alike / off_tick_readings AS usual_offset_share
FROM firsts LEFT JOIN usual USING (meter_id)
GROUP BY meter_id, usual_offset, alike
HAVING off_tick_readings + readings_far_ahead + readings_far_behind > 0
