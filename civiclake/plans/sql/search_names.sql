WITH terms AS (
    SELECT 'municipio' AS alvo, unnest(['porto zuvarem', 'XANDRORIA', 'São Brelundu']) AS busca
    UNION ALL
    SELECT 'pessoa', unnest(['zelvruno tuxarell', 'BROVADUZ, Maldrênia'])
),
targets AS (
    SELECT 'municipio' AS alvo, codigo_ibge AS chave, 0 AS numero, nome FROM municipios
    UNION ALL
    SELECT 'pessoa', id_parlamentar::VARCHAR, id_parlamentar, nome_completo FROM pessoas
),
names AS (
    SELECT busca AS name FROM terms UNION SELECT nome FROM targets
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
    FROM (SELECT * FROM grams WHERE name IN (SELECT busca FROM terms)) AS a
    JOIN (SELECT * FROM grams WHERE name IN (SELECT nome FROM targets)) AS b USING (gram)
    GROUP BY a.name, b.name, a.size, b.size
)
SELECT alvo, busca,
    row_number() OVER (PARTITION BY busca ORDER BY similaridade DESC, numero, chave)::INTEGER AS posicao,
    chave, nome, similaridade
FROM terms JOIN targets USING (alvo) JOIN scores ON asked = busca AND found = nome
WHERE similaridade >= 0.3
QUALIFY posicao <= 10
