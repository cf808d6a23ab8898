SELECT meter_id, share_percent, len(falling) AS readings,
       falling[(share_percent * len(falling) + 99) // 100] AS reading_value
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 100]) AS share_percent
      FROM (SELECT meter_id, list(reading_value ORDER BY reading_value DESC) AS falling
            FROM readings WHERE isfinite(reading_value) GROUP BY meter_id))
