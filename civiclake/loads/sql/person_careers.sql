WITH records AS (
    SELECT *, min(id_parlamentar) OVER (
        PARTITION BY if(length(digits) BETWEEN 1 AND 11, lpad(digits, 11, '0'), 'record ' || id_parlamentar)
    ) AS person
    FROM (SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM pessoas)
),
terms AS (
    SELECT *,
        (SELECT min(id) FROM dimensoes WHERE tabela = 'cargo' AND codigo = codigo_cargo) AS id_cargo,
        (
            SELECT first(id ORDER BY data_1turno DESC, id) FROM dimensoes
            WHERE tabela = 'eleicao' AND data_1turno <= inicio_mandato
        ) AS id_eleicao,
        (
            SELECT first(id ORDER BY if(inicio_mandato IS NULL, vigencia_inicio, NULL), vigencia_inicio DESC, id)
            FROM dimensoes
            WHERE tabela = 'partido' AND sigla = sigla_partido AND vigencia_inicio IS NOT NULL
                AND coalesce(vigencia_inicio <= inicio_mandato, true) AND coalesce(inicio_mandato < vigencia_fim, true)
        ) AS id_partido
    FROM (
        SELECT person, id_parlamentar, generate_subscripts(mandatos, 1) AS place, unnest(mandatos, recursive := true)
        FROM records
    )
),
memberships AS (
    SELECT *,
        (
            SELECT first(id ORDER BY if(data_filiacao IS NULL, vigencia_inicio, NULL), vigencia_inicio DESC, id)
            FROM dimensoes
            WHERE tabela = 'partido' AND sigla = sigla_partido AND vigencia_inicio IS NOT NULL
                AND coalesce(vigencia_inicio <= data_filiacao, true) AND coalesce(data_filiacao < vigencia_fim, true)
        ) AS id_partido
    FROM (
        SELECT person, id_parlamentar, generate_subscripts(filiacoes, 1) AS place, unnest(filiacoes, recursive := true)
        FROM records
    )
),
people AS (
    SELECT person, first(nome_completo ORDER BY nome_completo IS NULL, id_fonte, id_parlamentar) AS nome_completo
    FROM records GROUP BY person
)
SELECT person AS id_parlamentar, nome_completo,
    coalesce((
        SELECT list(
            struct_pack(id_cargo, id_eleicao, id_partido, codigo_ibge, codigo_uf, inicio_mandato, fim_mandato, situacao)
            ORDER BY terms.id_parlamentar, place
        )
        FROM terms WHERE terms.person = people.person AND id_cargo IS NOT NULL AND id_eleicao IS NOT NULL
    ), []) AS mandatos,
    coalesce((
        SELECT list(
            struct_pack(id_partido, data_filiacao, data_desfiliacao, motivo) ORDER BY memberships.id_parlamentar, place
        )
        FROM memberships WHERE memberships.person = people.person AND id_partido IS NOT NULL
    ), []) AS filiacoes
FROM people
