SELECT date_trunc('month', a.ending_timestamp)::DATE AS month_start,
       a.region AS from_region, b.region AS to_region,
       count(*) AS transfers, count(DISTINCT a.meter_id) AS meters
FROM intervals a
JOIN intervals b ON a.meter_id = b.meter_id AND a.ending_timestamp = b.starting_timestamp
WHERE a.starting_timestamp < a.ending_timestamp AND b.starting_timestamp < b.ending_timestamp
  AND a.region IS DISTINCT FROM b.region
GROUP BY ALL
