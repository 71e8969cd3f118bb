WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
facilities AS (
    SELECT codigo_ibge, ano, count(*) AS units,
        sum(saude.leitos_sus)::BIGINT AS leitos_sus,
        sum(saude.leitos_uti)::BIGINT AS leitos_uti,
        sum(saude.equipes_esf)::BIGINT AS equipes_esf
    FROM reports WHERE tema = 'saude' AND mes IS NULL
    GROUP BY ALL
),
used AS (
    SELECT * FROM (SELECT codigo_ibge, ano, mes, unidade, vitais.* FROM reports WHERE tema = 'vitais')
    QUALIFY rank() OVER (PARTITION BY codigo_ibge, ano ORDER BY mes IS NOT NULL) = 1
),
vitals AS (
    SELECT codigo_ibge, ano,
        sum(nascidos_vivos)::BIGINT AS nascidos_vivos,
        sum(obitos_geral)::BIGINT AS obitos_geral,
        sum(obitos_infantis)::BIGINT AS obitos_infantis
    FROM used
    GROUP BY ALL
)
SELECT codigo_ibge, ano, coalesce(units, 0) AS total_estabelecimentos, leitos_sus, leitos_uti, equipes_esf,
    nascidos_vivos, obitos_geral,
    TRY_CAST(round(100000::HUGEINT * obitos_infantis / nullif(nascidos_vivos, 0)) / 100 AS DECIMAL(6, 2))
        AS mortalidade_infantil
FROM facilities FULL JOIN vitals USING (codigo_ibge, ano)
