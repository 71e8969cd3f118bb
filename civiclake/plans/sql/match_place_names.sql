WITH unplaced AS (
    SELECT id, nome_municipio, codigo_uf FROM emendas WHERE codigo_ibge IS NULL AND nome_municipio IS NOT NULL
),
names AS (
    SELECT nome_municipio AS name FROM unplaced UNION SELECT nome FROM municipios
),
words AS (
    SELECT name, '  ' || unnest(regexp_extract_all(strip_accents(lower(name)), '[\pL\pN]+')) || ' ' AS padded FROM names
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(padded, unnest(range(1, length(padded) - 1)), 3) AS gram FROM words)
),
scores AS (
    SELECT a.name AS asked, b.name AS found, count(*) / (a.size + b.size - count(*)) AS similaridade
    FROM (SELECT * FROM grams WHERE name IN (SELECT nome_municipio FROM unplaced)) AS a
    JOIN (SELECT * FROM grams WHERE name IN (SELECT nome FROM municipios)) AS b USING (gram)
    GROUP BY a.name, b.name, a.size, b.size
),
best AS (
    SELECT id, codigo_ibge, similaridade
    FROM unplaced JOIN scores ON asked = nome_municipio JOIN municipios ON nome = found
    WHERE similaridade >= 0.3 AND coalesce(unplaced.codigo_uf = municipios.codigo_uf, true)
    QUALIFY similaridade = max(similaridade) OVER (PARTITION BY id)
)
SELECT id, nome_municipio, min(codigo_ibge) AS codigo_ibge, max(similaridade) AS similaridade,
    count(codigo_ibge) AS empatados
FROM unplaced LEFT JOIN best USING (id)
GROUP BY id, nome_municipio
