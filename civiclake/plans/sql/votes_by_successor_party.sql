WITH RECURSIVE valid AS (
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
parties AS (
    SELECT * FROM dimensoes WHERE tabela = 'partido'
),
reached AS (
    SELECT id AS origin, id FROM parties
    UNION
    SELECT origin, id_sucessor FROM reached JOIN parties USING (id) WHERE id_sucessor IN (SELECT id FROM parties)
),
heirs AS (
    SELECT origin, id, sigla FROM reached JOIN parties USING (id)
    WHERE id_sucessor IS NULL OR id_sucessor NOT IN (SELECT id FROM parties)
),
versioned AS (
    SELECT *, (
        SELECT parties.id FROM parties WHERE sigla = sigla_partido AND year(vigencia_inicio) <= ano_eleicao
        ORDER BY vigencia_inicio DESC, parties.id LIMIT 1
    ) AS origin
    FROM counted
)
SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, heirs.id AS id_partido, heirs.sigla,
    sum(votos)::BIGINT AS votos, count(DISTINCT sigla_partido) AS siglas_origem
FROM versioned LEFT JOIN heirs USING (origin)
GROUP BY ALL
