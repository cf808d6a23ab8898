WITH grid AS (
    SELECT *, period_start + INTERVAL 2160 HOUR AS period_end
    FROM (SELECT meter_id,
                 unnest(range(TIMESTAMPTZ '2024-01-01 00:00:00Z',
                              TIMESTAMPTZ '2025-01-01 00:00:00Z',
                              INTERVAL 2160 HOUR)) AS period_start
          FROM (SELECT DISTINCT meter_id FROM meter_topology WHERE meter_id IS NOT NULL))
), clipped AS (
    SELECT meter_id, period_start, greatest(starting_timestamp, period_start) AS low,
           least(ending_timestamp, period_end) AS high
    FROM grid JOIN intervals USING (meter_id) WHERE low < high
), pieces AS (
    SELECT *, lead(bound) OVER (PARTITION BY meter_id, period_start ORDER BY bound) AS next_bound
    FROM (SELECT meter_id, period_start, unnest([low, high]) AS bound FROM clipped)
), covered AS (
    SELECT meter_id, period_start, sum(epoch_us(next_bound) - epoch_us(bound)) / 3.6e9 AS in_hours
    FROM pieces p
    WHERE EXISTS (SELECT 1 FROM clipped c
                  WHERE c.meter_id = p.meter_id AND low <= bound AND bound < high)
    GROUP BY ALL
)
SELECT grid.*, coalesce(met, 0) AS interval_count, coalesce(in_hours, 0) AS covered_hours
FROM grid
LEFT JOIN (SELECT meter_id, period_start, count(*) AS met FROM clipped GROUP BY ALL)
USING (meter_id, period_start)
LEFT JOIN covered USING (meter_id, period_start)
