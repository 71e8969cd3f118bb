WITH names AS (
    SELECT DISTINCT trim(regexp_replace(strip_accents(lower(nome_completo)), '\s+', ' ', 'g')) AS name FROM pessoas
),
words AS (
    SELECT name, '  ' || unnest(regexp_extract_all(strip_accents(lower(name)), '[\pL\pN]+')) || ' ' AS padded FROM names
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(padded, unnest(range(1, length(padded) - 1)), 3) AS gram FROM words)
)
SELECT a.name AS nome_a, b.name AS nome_b, count(*) / (a.size + b.size - count(*)) AS similaridade
FROM grams AS a JOIN grams AS b USING (gram)
WHERE a.name < b.name AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.name, b.name, a.size, b.size
HAVING similaridade >= 0.8
