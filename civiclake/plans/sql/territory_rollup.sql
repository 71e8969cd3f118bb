WITH entries AS (
    SELECT DISTINCT ON (tabela, codigo) * FROM dimensoes ORDER BY id
),
places AS (
    SELECT m.* EXCLUDE (geom), codigo_regiao, populacao_total, pib_total,
        if(populacao_total IS NULL, NULL, pib_total) AS paired_gdp,
        if(pib_total IS NULL, NULL, populacao_total) AS paired_people
    FROM municipios AS m
    LEFT JOIN entries ON tabela = 'uf' AND codigo = codigo_uf
    LEFT JOIN (
        SELECT DISTINCT ON (codigo_ibge) * FROM demografia
        ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
    ) AS people USING (codigo_ibge)
),
levels AS (
    SELECT 'microrregiao' AS nivel, codigo_microrregiao AS codigo, * FROM places
    UNION ALL
    SELECT 'mesorregiao' AS nivel, codigo_mesorregiao AS codigo, * FROM places
    UNION ALL
    SELECT 'regiao_imediata' AS nivel, codigo_regiao_imediata AS codigo, * FROM places
    UNION ALL
    SELECT 'regiao_intermediaria' AS nivel, codigo_regiao_intermediaria AS codigo, * FROM places
    UNION ALL
    SELECT 'uf' AS nivel, codigo_uf AS codigo, * FROM places
    UNION ALL
    SELECT 'regiao' AS nivel, codigo_regiao AS codigo, * FROM places
    UNION ALL
    SELECT 'pais' AS nivel, NULL AS codigo, * FROM places
)
SELECT nivel, codigo::INTEGER AS codigo, count(*) AS municipios, sum(populacao_total)::BIGINT AS populacao_total,
    sum(pib_total)::DECIMAL(25, 2) AS pib_total,
    TRY_CAST(round(100000::HUGEINT * sum(paired_gdp) / nullif(sum(paired_people), 0)) / 100 AS DECIMAL(12, 2))
        AS pib_per_capita
FROM levels
GROUP BY nivel, codigo
