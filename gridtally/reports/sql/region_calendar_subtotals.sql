SELECT CASE WHEN grouping(reading_date) = 0 THEN 'day' WHEN grouping(month_start) = 0 THEN 'month'
            WHEN grouping(region) = 0 THEN 'region' ELSE 'all' END AS summary_level,
       region, month_start, reading_date,
       count(DISTINCT meter_id) AS meters, sum(reading_value_multiplier) AS scaled_sum
FROM (SELECT *, date_trunc('month', reading_date)::DATE AS month_start FROM enriched)
GROUP BY ROLLUP (region, month_start, reading_date) HAVING count(*) > 0
