SELECT region, reading_date, first(slot ORDER BY amount DESC, slot) AS peak_start,
       max(amount) AS peak_load, avg(amount) AS mean_load,
       mean_load / nullif(peak_load, 0) AS load_factor
FROM (SELECT region, reading_date, time_bucket(INTERVAL 15 MINUTE, reading_timestamp) AS slot,
             round(sum(reading_value_multiplier), 2) AS amount
      FROM enriched WHERE region IS NOT NULL AND reading_value_multiplier IS NOT NULL GROUP BY ALL)
GROUP BY region, reading_date
