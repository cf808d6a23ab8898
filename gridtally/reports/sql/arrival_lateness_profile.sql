SELECT feed, arrival_date, row_count, early_rows, late_rows,
       delays[(50 * row_count + 99) // 100] AS p50_delay,
       delays[(95 * row_count + 99) // 100] AS p95_delay,
       delays[(99 * row_count + 99) // 100] AS p99_delay,
       delays[row_count] AS max_delay
FROM (SELECT feed, arrival_timestamp::DATE AS arrival_date, count(*) AS row_count,
             count(*) FILTER (delay < 0) AS early_rows,
             count(*) FILTER (delay > 86400) AS late_rows,
             list(delay ORDER BY delay) AS delays
      FROM (SELECT *, floor((epoch_us(arrival_timestamp) - epoch_us(reading_timestamp)) / 1e6)
                          ::BIGINT AS delay
            FROM deliveries)
      WHERE delay IS NOT NULL GROUP BY ALL)
