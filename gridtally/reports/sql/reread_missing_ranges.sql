-- A run can only start or end at the edge of a request or next to a held tick.
WITH asked AS (
    SELECT meter_id, epoch_us(from_timestamp) AS low,
           low + (epoch_us(to_timestamp) - low) // 900000000 * 900000000 AS high
    FROM requests WHERE status = 'ok'
), held AS (
    SELECT DISTINCT meter_id, epoch_us(reading_timestamp) AS tick
    FROM usable WHERE reading_value IS NOT NULL
), edges AS (
    SELECT meter_id, unnest([low, high]) AS edge FROM asked
    UNION SELECT meter_id, tick + unnest([-1, 1]) * 900000000 FROM held
), missing AS (
    SELECT DISTINCT e.meter_id, edge, side
    FROM (SELECT *, unnest([-1, 0, 1]) * 900000000 AS side FROM edges) e
    JOIN asked a ON a.meter_id = e.meter_id AND edge + side BETWEEN low AND high
     AND (edge - low) % 900000000 = 0
    ANTI JOIN held h ON h.meter_id = e.meter_id AND tick = edge + side
), marked AS (
    SELECT meter_id, edge, min(side) = 0 AS opens, max(side) = 0 AS closes FROM missing GROUP BY ALL
)
SELECT f.meter_id, make_timestamptz(f.edge) AS from_timestamp,
       make_timestamptz(min(l.edge)) AS to_timestamp,
       (min(l.edge) - f.edge) // 900000000 + 1 AS ticks_missing
FROM marked f
JOIN marked l ON l.meter_id = f.meter_id AND l.edge >= f.edge AND (l.edge - f.edge) % 900000000 = 0
WHERE f.opens AND l.closes
GROUP BY f.meter_id, f.edge
