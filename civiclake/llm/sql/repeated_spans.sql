WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), windows AS (
    SELECT place, start, md5_number(bytes[start : start + 399]) AS content
    FROM (SELECT place, bytes, unnest(range(1, n_bytes - 398)) AS start FROM texts)
), repeated AS (
    SELECT place, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), edges AS (
    SELECT place, start,
        coalesce(start - lag(start) OVER in_text > 400, true) AS opens,
        coalesce(lead(start) OVER in_text - start > 400, true) AS closes
    FROM repeated WINDOW in_text AS (PARTITION BY place ORDER BY start)
), runs AS (
    SELECT place,
        list(start ORDER BY start) FILTER (opens) AS starts, list(start + 400 ORDER BY start) FILTER (closes) AS stops
    FROM edges GROUP BY place
), kept AS (
    SELECT *, list_zip(list_concat([1], stops), list_concat(starts, [n_bytes + 1])) AS gaps
    FROM texts LEFT JOIN runs USING (place)
), worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), passages AS (
    SELECT DISTINCT doc_id, md5_number(string_agg(word, ' ') OVER ahead) AS content
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS n FROM worded)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
    QUALIFY count(*) OVER ahead = 51
), sharing AS (
    SELECT doc_id FROM passages QUALIFY count(*) OVER (PARTITION BY content) > 1
)
SELECT doc_id, n_bytes,
    coalesce(list_sum(stops) - list_sum(starts), 0)::BIGINT AS n_removed,
    coalesce(len(starts), 0) AS n_spans,
    sha256(unhex(array_to_string([hex(bytes[gap[1] : gap[2] - 1]) FOR gap IN gaps], ''))) AS kept_sha256,
    doc_id IN (FROM sharing) AS has_duplicate_passage
FROM kept
