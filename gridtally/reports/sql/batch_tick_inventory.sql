WITH held AS (
    SELECT feed, arrival_timestamp, reading_timestamp, count(*) AS row_count
    FROM deliveries WHERE arrival_timestamp IS NOT NULL AND reading_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM held e
                  WHERE e.feed = h.feed AND e.reading_timestamp = h.reading_timestamp
                    AND e.arrival_timestamp < h.arrival_timestamp) AS sent_before
FROM held h
