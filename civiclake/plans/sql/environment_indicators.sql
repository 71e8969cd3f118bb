WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
land AS (
    SELECT codigo_ibge, ano, ambiente.* FROM reports WHERE tema = 'ambiente' AND mes IS NULL
),
yearly AS (
    SELECT codigo_ibge, ano,
        sum(desmatamento_km2)::DECIMAL(20, 3) AS desmatamento_km2,
        sum(area_protegida_km2)::DECIMAL(20, 3) AS area_protegida_km2,
        sum(focos_incendio)::BIGINT AS focos_incendio
    FROM land
    GROUP BY ALL
)
SELECT codigo_ibge, ano, desmatamento_km2,
    (SELECT sum(desmatamento_km2) FROM yearly WHERE codigo_ibge = y.codigo_ibge AND ano <= y.ano)::DECIMAL(20, 3)
        AS desmatamento_acumulado,
    area_protegida_km2,
    TRY_CAST(round(10000000::HUGEINT * area_protegida_km2 / nullif(1000 * area_km2, 0)) / 100 AS DECIMAL(5, 2))
        AS pct_area_protegida,
    focos_incendio,
    (
        SELECT bioma FROM land
        WHERE codigo_ibge = y.codigo_ibge AND ano = y.ano AND bioma IS NOT NULL AND land.area_km2 IS NOT NULL
        GROUP BY bioma ORDER BY sum(land.area_km2) DESC, bioma LIMIT 1
    ) AS bioma_predominante
FROM yearly AS y LEFT JOIN (SELECT * FROM municipios WHERE area_km2 > 0) AS m USING (codigo_ibge)
