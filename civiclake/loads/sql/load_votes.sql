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
)
SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge,
    first(sigla_partido ORDER BY sigla_partido IS NULL, id DESC) AS sigla_partido,
    sum(votos)::BIGINT AS votos, count(zona_eleitoral) AS zonas
FROM counted SEMI JOIN pessoas USING (id_parlamentar) SEMI JOIN municipios USING (codigo_ibge)
GROUP BY ALL
