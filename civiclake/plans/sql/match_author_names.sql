WITH names AS (
    SELECT nome_autor AS name FROM emendas UNION SELECT nome_completo FROM pessoas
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
    FROM (SELECT * FROM grams WHERE name IN (SELECT nome_autor FROM emendas)) AS a
    JOIN (SELECT * FROM grams WHERE name IN (SELECT nome_completo FROM pessoas)) AS b USING (gram)
    GROUP BY a.name, b.name, a.size, b.size
)
SELECT nome_autor, first(id_parlamentar ORDER BY similaridade DESC, id_parlamentar) AS id_parlamentar,
    max(similaridade) AS similaridade, count(id_parlamentar) AS candidatos
FROM (SELECT DISTINCT nome_autor FROM emendas WHERE nome_autor IS NOT NULL) AS authors
LEFT JOIN (SELECT * FROM scores WHERE similaridade >= 0.6) AS qualified ON asked = nome_autor
LEFT JOIN pessoas ON nome_completo = found
GROUP BY nome_autor
