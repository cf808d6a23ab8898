WITH sums AS (
    SELECT meter_id, date_trunc('hour', reading_timestamp) AS hour_start,
           sum(reading_value) AS hour_sum
    FROM readings WHERE reading_value IS NOT NULL GROUP BY ALL
)
SELECT s.*, sum(s.hour_sum) OVER last_day AS rolling_sum,
       (count(*) OVER last_day)::INT AS hours_present, e.hour_sum AS day_before_sum
FROM sums s
LEFT JOIN sums e ON e.meter_id = s.meter_id AND e.hour_start = s.hour_start - INTERVAL 24 HOUR
WINDOW last_day AS (PARTITION BY s.meter_id ORDER BY s.hour_start RANGE INTERVAL 23 HOUR PRECEDING)
