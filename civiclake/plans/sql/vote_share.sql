WITH valid AS (
    SELECT *
    FROM (
        SELECT DISTINCT * FROM votacao
        WHERE id IN (
            SELECT max(id) FROM votacao
            GROUP BY ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge, zona_eleitoral
        )
    )
    WHERE id_parlamentar IS NOT NULL AND codigo_ibge IS NOT NULL AND votos >= 0
),
counted AS (
    SELECT * FROM valid WHERE zona_eleitoral IS NULL
    UNION ALL
    SELECT * FROM valid
    ANTI JOIN (SELECT * FROM valid WHERE zona_eleitoral IS NULL) AS totals
        USING (ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge)
),
totals AS (
    SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, codigo_ibge, id_parlamentar, sum(votos)::BIGINT AS votos
    FROM counted
    GROUP BY ALL
)
SELECT *,
    sum(votos) OVER (PARTITION BY ano_eleicao, tipo_eleicao, turno, codigo_cargo, codigo_ibge)::BIGINT AS votos_validos,
    TRY_CAST(round(10000::HUGEINT * votos / nullif(votos_validos, 0)) / 10000 AS DECIMAL(6, 4)) AS percentual_votos
FROM totals
