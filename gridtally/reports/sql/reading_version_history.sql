WITH changes AS (
    SELECT meter_id, reading_timestamp, arrival_timestamp, max(reading_value) AS offer
    FROM usable WHERE reading_value IS NOT NULL
    GROUP BY meter_id, reading_timestamp, arrival_timestamp
    QUALIFY offer IS DISTINCT FROM lag(offer) OVER (
        PARTITION BY meter_id, reading_timestamp ORDER BY arrival_timestamp)
)
SELECT meter_id, reading_timestamp, (row_number() OVER by_arrival)::INT AS version_no,
       offer AS reading_value, arrival_timestamp AS valid_from,
       lead(arrival_timestamp) OVER by_arrival AS valid_to
FROM changes
WINDOW by_arrival AS (PARTITION BY meter_id, reading_timestamp ORDER BY arrival_timestamp)
QUALIFY count(*) OVER (PARTITION BY meter_id, reading_timestamp) > 1
