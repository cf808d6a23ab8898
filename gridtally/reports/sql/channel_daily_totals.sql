SELECT meter_id, reading_date, sum(reading_type_a) AS sum_a, sum(reading_type_b) AS sum_b,
       sum(reading_type_c) AS sum_c, sum(reading_type_d) AS sum_d,
       sum(list_sum([reading_type_a, reading_type_b, reading_type_c, reading_type_d])) AS sum_all
FROM readings GROUP BY ALL
