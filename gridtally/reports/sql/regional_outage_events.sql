-- Nothing changes between two successive bounds, so each bound stands for the slots up to the next.
WITH heard AS (
    SELECT DISTINCT meter_id, time_bucket(INTERVAL 15 MINUTE, reading_timestamp) AS slot FROM usable
), bounds AS (
    SELECT slot, lead(slot) OVER (ORDER BY slot) AS next_slot,
           row_number() OVER (ORDER BY slot) AS n
    FROM (SELECT DISTINCT unnest([slot, slot + INTERVAL 15 MINUTE]) AS slot
          FROM (SELECT slot FROM heard
                UNION SELECT time_bucket(INTERVAL 15 MINUTE, starting_timestamp) FROM intervals
                UNION SELECT time_bucket(INTERVAL 15 MINUTE, ending_timestamp) FROM intervals))
), members AS (
    SELECT DISTINCT t.region, s.meter_id, b.*, h.meter_id IS NULL AS silent
    FROM (SELECT meter_id, min(slot) AS first_slot, max(slot) AS last_slot FROM heard GROUP BY 1) s
    JOIN bounds b ON b.slot BETWEEN first_slot AND last_slot
    JOIN meter_topology t ON t.meter_id = s.meter_id AND t.region IS NOT NULL
     AND starting_timestamp <= b.slot AND b.slot < ending_timestamp
    LEFT JOIN heard h ON h.meter_id = s.meter_id AND h.slot = b.slot
), dark AS (
    SELECT region, n, count(*) FILTER (silent) AS silent_members,
           n - row_number() OVER (PARTITION BY region ORDER BY n) AS run
    FROM members GROUP BY region, n
    HAVING silent_members >= 2 AND 3 * silent_members >= count(*)
)
SELECT region, min(slot) AS event_start, max(next_slot) AS event_end,
       max(silent_members) AS peak_silent, count(DISTINCT meter_id) AS meters_affected
FROM dark JOIN members USING (region, n) WHERE silent
GROUP BY region, run
