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
)
SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge,
    reported.votos::BIGINT AS total_informado, sum(zones.votos)::BIGINT AS soma_das_zonas, count(*) AS zonas,
    (reported.votos - sum(zones.votos))::BIGINT AS diferenca
FROM valid AS reported
JOIN valid AS zones USING (ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge)
WHERE reported.zona_eleitoral IS NULL AND zones.zona_eleitoral IS NOT NULL
GROUP BY ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge, reported.votos
HAVING diferenca <> 0
