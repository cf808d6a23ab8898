WITH named AS (
    SELECT meter_id, reading_timestamp, arrival_timestamp AS batch, count(*) AS batch_rows
    FROM usable GROUP BY ALL
), effects AS (
    SELECT meter_id, reading_timestamp, reading_date, batch, batch_rows,
           min(arrival_timestamp) = batch AS is_new,
           arg_max(reading_value, (arrival_timestamp, reading_value)) IS DISTINCT FROM
           arg_max(reading_value, (arrival_timestamp, reading_value))
               FILTER (arrival_timestamp < batch) AS is_changed
    FROM named JOIN usable USING (meter_id, reading_timestamp)
    WHERE arrival_timestamp <= batch
    GROUP BY meter_id, reading_timestamp, reading_date, batch, batch_rows
)
SELECT batch AS arrival_timestamp, sum(batch_rows)::BIGINT AS row_count,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND is_changed) AS corrected,
       count(*) FILTER (NOT is_new AND NOT is_changed) AS unchanged,
       count(DISTINCT reading_date) FILTER (is_new OR is_changed) AS dates_touched
FROM effects GROUP BY batch
