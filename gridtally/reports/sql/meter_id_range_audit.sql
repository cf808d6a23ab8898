WITH ids AS (
    SELECT meter_id,
           CASE WHEN registered IS NULL THEN 'unregistered' WHEN heard IS NULL THEN 'silent'
                ELSE 'reporting' END AS status
    FROM (SELECT DISTINCT meter_id, true AS heard FROM deliveries)
    FULL JOIN (SELECT DISTINCT meter_id, true AS registered FROM meter_topology) USING (meter_id)
    WHERE meter_id IS NOT NULL
), placed AS (
    SELECT *, meter_id::HUGEINT - row_number() OVER (PARTITION BY status ORDER BY meter_id) AS run,
           lead(meter_id) OVER (ORDER BY meter_id) AS next_id
    FROM ids
)
SELECT *, last_id - first_id + 1 AS id_count
FROM (SELECT min(meter_id) AS first_id, max(meter_id) AS last_id, status
      FROM placed GROUP BY status, run
      UNION ALL
      SELECT meter_id + 1, next_id - 1, 'free' FROM placed WHERE next_id - 1 > meter_id)
