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
people AS (
    SELECT person,
        first(nome_completo ORDER BY nome_completo IS NULL, id_fonte, id_parlamentar) AS nome_completo,
        first(genero ORDER BY genero IS NULL, id_fonte, id_parlamentar) AS genero,
        first(data_nascimento ORDER BY data_nascimento IS NULL, id_fonte, id_parlamentar) AS data_nascimento
    FROM records GROUP BY person
)
SELECT loaded.id, person AS id_parlamentar, nome_completo, genero, data_nascimento,
    ano_eleicao, e.nome AS eleicao, e.data_1turno, o.nome AS cargo, o.esfera,
    sigla_partido, p.nome AS partido, p.numero AS numero_partido, place AS codigo_ibge, situacao_turno, despesa_campanha
FROM loaded
JOIN people USING (person)
JOIN dimensoes AS e ON e.id = id_eleicao
JOIN dimensoes AS o ON o.id = id_cargo
JOIN dimensoes AS p ON p.id = id_partido
