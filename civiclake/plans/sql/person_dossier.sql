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
    SELECT id_parlamentar, ano_eleicao, tipo_eleicao, turno, codigo_cargo, sum(votos)::BIGINT AS votos
    FROM counted
    GROUP BY ALL
)
SELECT id_parlamentar, nome_completo,
    coalesce((
        SELECT list(struct_pack(id, ano_eleicao, codigo_cargo, sigla_partido, situacao_turno) ORDER BY id)
        FROM candidaturas WHERE id_parlamentar = p.id_parlamentar
    ), []) AS candidaturas,
    coalesce((
        SELECT list_sort(list(struct_pack(ano_eleicao, tipo_eleicao, turno, codigo_cargo, votos)))
        FROM totals WHERE id_parlamentar = p.id_parlamentar
    ), []) AS votacoes,
    coalesce((
        SELECT list(struct_pack(id, ano_loa, codigo_ibge, valor_pago) ORDER BY id)
        FROM emendas WHERE id_parlamentar = p.id_parlamentar
    ), []) AS emendas
FROM pessoas AS p
