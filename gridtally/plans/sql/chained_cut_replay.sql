WITH RECURSIVE made AS (
    SELECT meter_id, starting_timestamp, ending_timestamp, region, 0 AS depth,
           NULL::BIGINT AS last_cut_id
    FROM intervals
    UNION ALL
    SELECT meter_id, unnest([starting_timestamp, cut]), unnest([cut, ending_timestamp]),
           unnest([first_region, second_region]), depth + 1, cut_id
    FROM made m JOIN valid_cuts USING (meter_id, starting_timestamp, ending_timestamp)
    WHERE cut_id = (SELECT min(c.cut_id) FROM valid_cuts c
                    WHERE c.meter_id = m.meter_id AND c.starting_timestamp = m.starting_timestamp
                      AND c.ending_timestamp = m.ending_timestamp
                      AND coalesce(c.cut_id > m.last_cut_id, true))
)
SELECT * FROM made m
WHERE NOT EXISTS (SELECT 1 FROM valid_cuts c
                  WHERE c.meter_id = m.meter_id AND c.starting_timestamp = m.starting_timestamp
                    AND c.ending_timestamp = m.ending_timestamp
                    AND coalesce(c.cut_id > m.last_cut_id, true))
