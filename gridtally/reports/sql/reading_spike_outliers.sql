WITH finite AS (
    SELECT * FROM readings WHERE isfinite(reading_value)
), centres AS (
    SELECT meter_id, reading_hour,
           list(reading_value ORDER BY reading_value)[(count(*) + 1) // 2] AS typical_value
    FROM finite GROUP BY meter_id, reading_hour HAVING count(*) >= 12
), deviations AS (
    SELECT *, abs(reading_value - typical_value) AS deviation
    FROM finite JOIN centres USING (meter_id, reading_hour)
), spreads AS (
    SELECT meter_id, reading_hour,
           list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS typical_deviation
    FROM deviations GROUP BY meter_id, reading_hour
)
SELECT meter_id, reading_timestamp, reading_value, typical_value, typical_deviation
FROM deviations JOIN spreads USING (meter_id, reading_hour)
WHERE typical_deviation > 0 AND deviation - 8 * typical_deviation > 0.005
