WITH records AS (
    SELECT *, min(id_parlamentar) OVER (
        PARTITION BY if(length(digits) BETWEEN 1 AND 11, lpad(digits, 11, '0'), 'record ' || id_parlamentar)
    ) AS person
    FROM (SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM pessoas)
),
elections AS (
    SELECT DISTINCT ON (ano, tipo) * FROM dimensoes WHERE tabela = 'eleicao' ORDER BY id
),
offices AS (
    SELECT DISTINCT ON (codigo) * FROM dimensoes WHERE tabela = 'cargo' ORDER BY id
),
parties AS (
    SELECT DISTINCT ON (e.id, p.sigla) e.id AS election, p.*
    FROM elections AS e JOIN dimensoes AS p ON p.tabela = 'partido' AND p.vigencia_inicio <= e.data_1turno
        AND coalesce(e.data_1turno < p.vigencia_fim, true)
    ORDER BY p.vigencia_inicio DESC, p.id
),
loaded AS (
    SELECT DISTINCT ON (e.id, o.id, c.id_parlamentar, place)
        c.*, person, if(o.esfera = 'Municipal', c.codigo_ibge, NULL) AS place,
        e.id AS id_eleicao, o.id AS id_cargo, p.id AS id_partido
    FROM candidaturas AS c
    JOIN records USING (id_parlamentar)
    JOIN elections AS e ON e.ano = ano_eleicao AND e.tipo = tipo_eleicao
    JOIN offices AS o ON o.codigo = codigo_cargo
    JOIN parties AS p ON p.election = e.id AND p.sigla = sigla_partido
    WHERE o.esfera IS DISTINCT FROM 'Municipal' OR c.codigo_ibge IN (SELECT codigo_ibge FROM municipios)
    ORDER BY c.id DESC
),
newest AS (
    SELECT DISTINCT ON (ano_eleicao, tipo_eleicao, turno, codigo_cargo, person, codigo_ibge, zona_eleitoral) v.*, person
    FROM votacao AS v JOIN records USING (id_parlamentar) SEMI JOIN municipios USING (codigo_ibge)
    ORDER BY v.id DESC
),
counted AS (
    SELECT * FROM newest WHERE votos >= 0
    QUALIFY rank() OVER (
        PARTITION BY ano_eleicao, tipo_eleicao, turno, codigo_cargo, person, codigo_ibge
        ORDER BY zona_eleitoral IS NOT NULL
    ) = 1
),
totals AS (
    SELECT ano_eleicao, tipo_eleicao, turno, codigo_cargo, person, codigo_ibge, sum(votos) AS votos,
        first(sigla_partido ORDER BY sigla_partido IS NULL, id DESC) AS sigla_partido,
        first(id_fonte ORDER BY id DESC) AS id_fonte,
        sum(sum(votos)) OVER (PARTITION BY ano_eleicao, tipo_eleicao, turno, codigo_cargo, codigo_ibge) AS contest
    FROM counted
    GROUP BY ano_eleicao, tipo_eleicao, turno, codigo_cargo, person, codigo_ibge
)
SELECT e.id AS id_eleicao, turno, o.id AS id_cargo, person AS id_parlamentar, codigo_ibge, p.id AS id_partido,
    votos::BIGINT AS votos,
    (((20000 * votos + contest) // nullif(2 * contest, 0))::INTEGER * 0.0001)::DECIMAL(6, 4) AS percentual_votos,
    (
        SELECT first(situacao_turno ORDER BY loaded.id DESC) FROM loaded
        WHERE loaded.id_eleicao = e.id AND loaded.id_cargo = o.id AND loaded.person = totals.person
            AND coalesce(place = totals.codigo_ibge, true)
    ) AS situacao,
    id_fonte
FROM totals
JOIN elections AS e ON e.ano = ano_eleicao AND e.tipo = tipo_eleicao
JOIN offices AS o ON o.codigo = codigo_cargo
JOIN parties AS p ON p.election = e.id AND p.sigla = sigla_partido
