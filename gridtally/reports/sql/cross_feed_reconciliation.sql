WITH items AS (
    SELECT feed, reading_date, meter_id, reading_timestamp, reading_type,
           arg_max(reading_value, (arrival_timestamp, reading_value)) AS amount
    FROM usable WHERE reading_value IS NOT NULL AND reading_type IS NOT NULL GROUP BY ALL
), pairs(feed_a, feed_b) AS (VALUES (1, 2), (1, 3), (2, 3))
SELECT feed_a, feed_b, reading_date,
       count(*) FILTER (b.amount IS NULL) AS only_a, count(*) FILTER (a.amount IS NULL) AS only_b,
       count(*) FILTER (a.amount = b.amount) AS agreeing,
       count(*) FILTER (a.amount <> b.amount) AS differing,
       max(abs(a.amount - b.amount)) AS max_difference
FROM (SELECT * FROM pairs JOIN items ON feed = feed_a) a
FULL JOIN (SELECT * FROM pairs JOIN items ON feed = feed_b) b
USING (feed_a, feed_b, reading_date, meter_id, reading_timestamp, reading_type)
GROUP BY ALL
