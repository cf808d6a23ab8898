WITH spans AS (
    SELECT meter_id, starting_timestamp, ending_timestamp, count(*) AS copy_count,
           meter_id IS NOT NULL AND starting_timestamp IS NOT NULL AND ending_timestamp IS NOT NULL
               AS whole
    FROM meter_topology GROUP BY meter_id, starting_timestamp, ending_timestamp
), placed AS (
    SELECT *, (SELECT max(e.ending_timestamp) FROM spans e
               WHERE e.meter_id = s.meter_id AND e.starting_timestamp < e.ending_timestamp
                 AND (e.starting_timestamp, e.ending_timestamp)
                     < (s.starting_timestamp, s.ending_timestamp)) AS reach
    FROM spans s WHERE starting_timestamp < ending_timestamp
)
SELECT meter_id, starting_timestamp, ending_timestamp, issue, reach FROM (
    SELECT *, 'null_key' AS issue FROM spans WHERE NOT whole
    UNION ALL BY NAME SELECT *, 'repeated' AS issue FROM spans WHERE whole AND copy_count > 1
    UNION ALL BY NAME
    SELECT *, 'empty' AS issue FROM spans WHERE whole AND starting_timestamp = ending_timestamp
    UNION ALL BY NAME
    SELECT *, 'inverted' AS issue FROM spans WHERE whole AND starting_timestamp > ending_timestamp
    UNION ALL BY NAME SELECT *, 'overlap' AS issue FROM placed WHERE starting_timestamp < reach
    UNION ALL BY NAME SELECT *, 'gap' AS issue FROM placed WHERE starting_timestamp > reach)
