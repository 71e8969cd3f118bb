WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
used AS (
    SELECT * FROM (SELECT codigo_ibge, ano, mes, unidade, seguranca.* FROM reports WHERE tema = 'seguranca')
    QUALIFY rank() OVER (PARTITION BY codigo_ibge, ano ORDER BY mes IS NOT NULL) = 1
),
yearly AS (
    SELECT codigo_ibge, ano,
        sum(homicidios)::BIGINT AS homicidios,
        sum(roubos)::BIGINT AS roubos,
        sum(furtos)::BIGINT AS furtos
    FROM used
    GROUP BY ALL
)
SELECT yearly.*, populacao, ano_referencia AS ano_populacao,
    TRY_CAST(round(10000000::HUGEINT * homicidios / nullif(populacao, 0)) / 100 AS DECIMAL(6, 2))
        AS taxa_homicidios_100k
FROM yearly
LEFT JOIN LATERAL (
    SELECT populacao_total AS populacao, ano_referencia FROM demografia
    WHERE codigo_ibge = yearly.codigo_ibge AND ano_referencia <= yearly.ano AND populacao_total > 0
    ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
    LIMIT 1
) AS known ON true
