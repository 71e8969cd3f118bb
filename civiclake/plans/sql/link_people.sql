WITH RECURSIVE records AS (
    SELECT *, CASE WHEN length(digits) BETWEEN 1 AND 11 THEN lpad(digits, 11, '0') END AS tax_key
    FROM (SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM pessoas)
),
links AS (
    SELECT a.id_parlamentar AS id, b.id_parlamentar AS other FROM records AS a JOIN records AS b USING (tax_key)
    UNION
    SELECT a.id_parlamentar, b.id_parlamentar FROM records AS a JOIN records AS b USING (titulo_eleitor)
    WHERE titulo_eleitor <> ''
),
reached AS (
    SELECT id_parlamentar AS origin, id_parlamentar AS id FROM pessoas
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT origin AS id_parlamentar, min(id) AS id_grupo, count(*) AS registros, count(DISTINCT tax_key) AS cpfs
FROM reached JOIN records ON id_parlamentar = id
GROUP BY origin
