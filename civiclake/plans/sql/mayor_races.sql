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
    SELECT ano_eleicao, tipo_eleicao, codigo_ibge, turno, id_parlamentar, sum(votos)::BIGINT AS votos
    FROM counted WHERE codigo_cargo = 11
    GROUP BY ALL
),
standings AS (
    SELECT ano_eleicao, tipo_eleicao, codigo_ibge, turno,
        list(id_parlamentar ORDER BY votos DESC, id_parlamentar) AS ids, list(votos ORDER BY votos DESC) AS tallies
    FROM totals
    GROUP BY ALL
)
SELECT ano_eleicao, tipo_eleicao, codigo_ibge, turno, len(ids) AS candidatos,
    ids[1] AS id_primeiro, tallies[1] AS votos_primeiro, ids[2] AS id_segundo, tallies[2] AS votos_segundo,
    (tallies[1] - tallies[2]) / nullif(list_sum(tallies), 0) AS margem,
    coalesce(tallies[1] = tallies[2], false) AS empate
FROM standings
QUALIFY turno = max(turno) OVER (PARTITION BY ano_eleicao, tipo_eleicao, codigo_ibge)
