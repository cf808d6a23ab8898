SELECT snapshot_no, meter_id, starting_timestamp, ending_timestamp,
       CASE WHEN older.held IS NULL THEN 'insert' WHEN newer.held IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       older.region AS old_region, older.update_timestamp AS old_update_timestamp,
       newer.region AS new_region, newer.update_timestamp AS new_update_timestamp
FROM (SELECT * REPLACE (next_no AS snapshot_no), true AS held
      FROM copies WHERE next_no IS NOT NULL) older
FULL JOIN (SELECT *, true AS held FROM copies WHERE previous_no IS NOT NULL) newer
USING (snapshot_no, meter_id, starting_timestamp, ending_timestamp)
WHERE older.held IS DISTINCT FROM newer.held OR older.region IS DISTINCT FROM newer.region
   OR older.update_timestamp IS DISTINCT FROM newer.update_timestamp
