WITH filings AS (
    SELECT * FROM financas WHERE id IN (SELECT max(id) FROM financas GROUP BY codigo_ibge, ano)
),
spending AS (
    SELECT codigo_ibge, ano,
        CASE WHEN populacao_ref >= 100000 THEN 'grande' WHEN populacao_ref >= 20000 THEN 'medio' ELSE 'pequeno' END
            AS porte,
        TRY_CAST(round(100::HUGEINT * despesa_saude / nullif(populacao_ref, 0)) / 100 AS DECIMAL(15, 2))
            AS saude_per_capita
    FROM filings
    WHERE populacao_ref > 0 AND despesa_saude IS NOT NULL
)
SELECT *, count(*) OVER peers AS pares,
    rank() OVER (peers ORDER BY saude_per_capita DESC) AS posicao,
    cume_dist() OVER (peers ORDER BY saude_per_capita) AS percentil,
    median(saude_per_capita::DOUBLE) OVER peers AS mediana
FROM spending
WINDOW peers AS (PARTITION BY ano, porte)
