SELECT calendar_date, region, count(DISTINCT meter_id) AS meters
FROM (SELECT *, DATE '2024-01-01' + unnest(range(367))::INT AS calendar_date FROM meter_topology)
WHERE meter_id IS NOT NULL
  AND starting_timestamp <= calendar_date AND calendar_date < ending_timestamp
GROUP BY ALL
