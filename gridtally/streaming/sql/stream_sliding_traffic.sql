SELECT feed, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       count(*) - count(reading_value) AS null_values,
       min(reading_value) FILTER (isfinite(reading_value)) AS min_value,
       max(reading_value) FILTER (isfinite(reading_value)) AS max_value
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, reading_timestamp)
                - unnest(range(4)) * INTERVAL 15 MINUTE AS window_start
      FROM deliveries WHERE reading_timestamp IS NOT NULL)
GROUP BY feed, window_start
