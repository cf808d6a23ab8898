WITH loads AS (
    SELECT region, meter_id, time_bucket(INTERVAL 15 MINUTE, reading_timestamp) AS peak_start,
           sum(reading_value_multiplier) AS meter_load
    FROM enriched WHERE region IS NOT NULL AND reading_value_multiplier IS NOT NULL GROUP BY ALL
), peaks AS (
    SELECT region, peak_start, round(sum(meter_load), 2) AS peak_load
    FROM loads GROUP BY region, peak_start
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY peak_load DESC, peak_start) = 1
)
SELECT region, meter_id, peak_start, peak_load, meter_load,
       meter_load / nullif(peak_load, 0) AS peak_share
FROM loads JOIN peaks USING (region, peak_start)
