WITH elected AS (
    SELECT candidaturas.*, nome_completo
    FROM candidaturas LEFT JOIN pessoas USING (id_parlamentar)
    WHERE situacao_turno = 'Eleito' AND codigo_cargo IN (11, 12, 13) AND id IN (
        SELECT max(id) FROM candidaturas
        WHERE tipo_eleicao = 'Ordinária' AND id_parlamentar IS NOT NULL AND codigo_ibge IS NOT NULL
        GROUP BY ano_eleicao, codigo_cargo, id_parlamentar, codigo_ibge
    )
),
terms AS (
    SELECT codigo_ibge, (ano_eleicao + 1)::SMALLINT AS ano,
        last(nome_completo ORDER BY id) FILTER (codigo_cargo = 11) AS nome_prefeito,
        last(sigla_partido ORDER BY id) FILTER (codigo_cargo = 11) AS partido_prefeito,
        last(nome_completo ORDER BY id) FILTER (codigo_cargo = 12) AS vice_prefeito,
        count(*) FILTER (codigo_cargo = 13) AS total_vereadores
    FROM elected
    GROUP BY ALL
)
SELECT terms.*, gestao.tem_plano_diretor, gestao.tem_conselho_saude, gestao.tem_guarda_municipal,
    gestao.total_servidores
FROM terms
LEFT JOIN LATERAL (
    SELECT gestao FROM setoriais WHERE tema = 'gestao' AND codigo_ibge = terms.codigo_ibge AND ano <= terms.ano
    ORDER BY ano DESC, id DESC LIMIT 1
) AS answers ON true
