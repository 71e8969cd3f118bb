WITH scores AS (
    SELECT DISTINCT ON (codigo_ibge) codigo_ibge, idhm, ano_referencia
    FROM demografia JOIN municipios USING (codigo_ibge)
    WHERE idhm BETWEEN 0 AND 1
    ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
),
breaks AS (
    SELECT sorted[(unnest([1, 2, 3, 4]) * len(sorted) + 4) // 5] AS cut
    FROM (SELECT list(idhm ORDER BY idhm) AS sorted FROM scores)
),
classed AS (
    SELECT *, (SELECT 1 + count(*) FROM breaks WHERE cut < idhm)::INTEGER AS classe FROM scores
)
SELECT codigo_ibge, nome, idhm, ano_referencia, classe,
    min(idhm) OVER (PARTITION BY classe) AS classe_min, max(idhm) OVER (PARTITION BY classe) AS classe_max
FROM municipios LEFT JOIN classed USING (codigo_ibge)
