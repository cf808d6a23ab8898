WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, E' \t\f\r' || chr(11)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, trimmed <> '' AND line_pages >= 3 AND line_pages / site_pages > 0.02 AS dropped
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS line_pages FROM lines) l
    JOIN (SELECT source AS site, count(*) AS site_pages FROM documents GROUP BY source) s
      ON l.source IS NOT DISTINCT FROM s.site
)
SELECT d.doc_id, d.source,
       CASE WHEN d.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text,
       count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source, d.text
