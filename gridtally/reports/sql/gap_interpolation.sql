WITH gaps AS (
    SELECT meter_id, reading_timestamp AS known_at, reading_value AS earlier,
           lead(reading_value) OVER by_time AS later,
           (epoch_us(lead(reading_timestamp) OVER by_time) - epoch_us(reading_timestamp))
               // 900000000 - 1 AS ticks
    FROM readings
    WHERE isfinite(reading_value) AND epoch_us(reading_timestamp) % 900000000 = 0
    WINDOW by_time AS (PARTITION BY meter_id ORDER BY reading_timestamp)
    QUALIFY ticks BETWEEN 1 AND 8
)
SELECT meter_id, known_at + step * INTERVAL 15 MINUTE AS reading_timestamp,
       earlier + (later - earlier) * step / (ticks + 1) AS estimated_value, ticks::INT AS gap_ticks
FROM (SELECT *, unnest(generate_series(1, ticks)) AS step FROM gaps)
