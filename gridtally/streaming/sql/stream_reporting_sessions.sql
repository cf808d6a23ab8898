WITH instants AS (
    SELECT meter_id, reading_timestamp, count(*) AS row_count,
           coalesce(reading_timestamp > INTERVAL 30 MINUTE + lag(reading_timestamp) OVER (
               PARTITION BY meter_id ORDER BY reading_timestamp), true)::INT AS opens
    FROM deliveries WHERE meter_id IS NOT NULL AND reading_timestamp IS NOT NULL
    GROUP BY meter_id, reading_timestamp
)
SELECT meter_id, min(reading_timestamp) AS session_start, max(reading_timestamp) AS session_end,
       sum(row_count)::BIGINT AS deliveries
FROM (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY reading_timestamp) AS session_no
      FROM instants)
GROUP BY meter_id, session_no
