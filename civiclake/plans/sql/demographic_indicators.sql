SELECT codigo_ibge, ano_referencia, fonte_dado, populacao_total,
    TRY_CAST(round(100000::HUGEINT * populacao_total / nullif(1000 * area_km2, 0)) / 100 AS DECIMAL(10, 2))
        AS densidade_demografica,
    TRY_CAST(round(10000::HUGEINT * populacao_urbana / nullif(populacao_total, 0)) / 100 AS DECIMAL(5, 2))
        AS taxa_urbanizacao,
    TRY_CAST(round(100000::HUGEINT * pib_total / nullif(populacao_total, 0)) / 100 AS DECIMAL(12, 2))
        AS pib_per_capita
FROM demografia LEFT JOIN (SELECT * FROM municipios WHERE area_km2 > 0) AS m USING (codigo_ibge)
WHERE id IN (SELECT max(id) FROM demografia GROUP BY codigo_ibge, ano_referencia, fonte_dado)
