WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *, count(*) OVER (PARTITION BY source) AS site_pages
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
), lines AS (
    SELECT page, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM pages)
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS line_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept,
        count(*) AS n_lines, count_if(dropped) AS n_dropped_lines
    FROM (SELECT *, content != '' AND line_pages >= 5 AND line_pages / site_pages > 0.02 AS dropped FROM counted)
    GROUP BY page
)
SELECT doc_id, d.source, kept AS text,
    coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped_lines, 0)::INT AS n_dropped_lines
FROM documents d
LEFT JOIN pages p ON p.source IS NOT DISTINCT FROM d.source AND p.text = d.text
LEFT JOIN cleaned USING (page)
