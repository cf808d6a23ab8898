SELECT meter_id, slot + INTERVAL 15 MINUTE AS gap_start,
       lead(slot) OVER (PARTITION BY meter_id ORDER BY slot) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 900000000 AS missing_slots
FROM (SELECT DISTINCT meter_id, time_bucket(INTERVAL 15 MINUTE, reading_timestamp) AS slot
      FROM usable WHERE reading_value IS NOT NULL)
QUALIFY missing_slots > 0
