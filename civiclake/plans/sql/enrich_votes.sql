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
    SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge, sum(votos)::BIGINT AS votos,
        first(sigla_partido ORDER BY sigla_partido IS NULL, id DESC) AS sigla_partido
    FROM counted
    GROUP BY ALL
),
elections AS (
    SELECT DISTINCT ON (ano, tipo) * FROM dimensoes WHERE tabela = 'eleicao' ORDER BY id
),
offices AS (
    SELECT DISTINCT ON (codigo) * FROM dimensoes WHERE tabela = 'cargo' ORDER BY id
)
SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, id_parlamentar, codigo_ibge, votos,
    e.nome AS eleicao, o.nome AS cargo, nome_completo AS candidato, party.nome AS partido, m.nome AS municipio
FROM totals
LEFT JOIN elections AS e ON e.ano = ano_eleicao AND e.tipo = tipo_eleicao
LEFT JOIN offices AS o ON o.codigo = codigo_cargo
LEFT JOIN pessoas USING (id_parlamentar)
LEFT JOIN municipios AS m USING (codigo_ibge)
LEFT JOIN LATERAL (
    SELECT nome FROM dimensoes
    WHERE tabela = 'partido' AND sigla = totals.sigla_partido AND vigencia_inicio <= e.data_1turno
        AND (vigencia_fim IS NULL OR e.data_1turno < vigencia_fim)
    ORDER BY vigencia_inicio DESC, id LIMIT 1
) AS party ON true
