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
shares AS (
    SELECT ano_eleicao, codigo_cargo, codigo_ibge, sigla_partido,
        sum(sum(votos)) OVER (PARTITION BY ano_eleicao, codigo_cargo, codigo_ibge) AS total,
        TRY_CAST(round(10000::HUGEINT * sum(votos) / nullif(total, 0)) / 10000 AS DECIMAL(6, 4)) AS fraction
    FROM counted
    WHERE tipo_eleicao = 'Ordinária' AND turno = 1 AND sigla_partido IS NOT NULL
    GROUP BY ano_eleicao, codigo_cargo, codigo_ibge, sigla_partido
    QUALIFY total > 0
),
earlier AS (
    SELECT * REPLACE (ano_eleicao + 4 AS ano_eleicao) FROM shares
),
paired AS (
    SELECT ano_eleicao, codigo_cargo, codigo_ibge FROM shares
    INTERSECT
    SELECT ano_eleicao, codigo_cargo, codigo_ibge FROM earlier
)
SELECT ano_eleicao::SMALLINT AS ano_eleicao, codigo_cargo, codigo_ibge, sigla_partido,
    coalesce(shares.fraction, 0)::DECIMAL(6, 4) AS parcela,
    coalesce(earlier.fraction, 0)::DECIMAL(6, 4) AS parcela_anterior,
    (parcela - parcela_anterior)::DECIMAL(6, 4) AS variacao
FROM shares
FULL JOIN earlier USING (ano_eleicao, codigo_cargo, codigo_ibge, sigla_partido)
SEMI JOIN paired USING (ano_eleicao, codigo_cargo, codigo_ibge)
