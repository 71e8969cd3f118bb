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
received AS (
    SELECT id_parlamentar, codigo_ibge, sum(votos) AS ballots FROM counted
    WHERE ano_eleicao = 2022 AND tipo_eleicao = 'Ordinária' AND turno = 1 AND codigo_cargo IN (5, 6)
    GROUP BY ALL
),
sent AS (
    SELECT id_parlamentar, codigo_ibge, count(*) AS allocations, sum(valor_pago) AS paid FROM emendas
    WHERE ano_loa BETWEEN 2023 AND 2026 AND id_parlamentar IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ALL
),
places AS (
    SELECT id_parlamentar, codigo_ibge, coalesce(ballots, 0)::BIGINT AS votos, coalesce(allocations, 0) AS emendas,
        coalesce(paid, 0)::DECIMAL(25, 2) AS valor_pago
    FROM received FULL JOIN sent USING (id_parlamentar, codigo_ibge)
)
SELECT *,
    votos / nullif(sum(votos) OVER (PARTITION BY id_parlamentar), 0) AS parcela_votos,
    valor_pago::DOUBLE / nullif(sum(valor_pago) OVER (PARTITION BY id_parlamentar), 0) AS parcela_valor
FROM places
WHERE id_parlamentar IN (SELECT id_parlamentar FROM received INTERSECT SELECT id_parlamentar FROM sent)
