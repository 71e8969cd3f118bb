WITH elections AS (
    SELECT DISTINCT ON (ano, tipo) * FROM dimensoes WHERE tabela = 'eleicao' ORDER BY id
),
offices AS (
    SELECT DISTINCT ON (codigo) * FROM dimensoes WHERE tabela = 'cargo' ORDER BY id
),
checked AS (
    SELECT c.id, e.id AS id_eleicao, o.id AS id_cargo, party.id AS id_partido, id_parlamentar,
        if(o.esfera = 'Municipal', c.codigo_ibge, NULL) AS codigo_ibge,
        CASE
            WHEN e.id IS NULL THEN 'sem_eleicao'
            WHEN o.id IS NULL THEN 'sem_cargo'
            WHEN party.id IS NULL THEN 'sem_partido'
            WHEN NOT EXISTS (FROM pessoas WHERE id_parlamentar = c.id_parlamentar) THEN 'sem_pessoa'
            WHEN o.esfera = 'Municipal' AND NOT EXISTS (FROM municipios WHERE codigo_ibge = c.codigo_ibge)
                THEN 'sem_municipio'
        END AS motivo
    FROM candidaturas AS c
    LEFT JOIN elections AS e ON e.ano = ano_eleicao AND e.tipo = tipo_eleicao
    LEFT JOIN offices AS o ON o.codigo = codigo_cargo
    LEFT JOIN LATERAL (
        SELECT id FROM dimensoes
        WHERE tabela = 'partido' AND sigla = c.sigla_partido AND vigencia_inicio <= e.data_1turno
            AND (vigencia_fim IS NULL OR e.data_1turno < vigencia_fim)
        ORDER BY vigencia_inicio DESC, id LIMIT 1
    ) AS party ON true
)
SELECT * EXCLUDE (motivo),
    CASE
        WHEN motivo IS NOT NULL THEN motivo
        WHEN id < max(id) OVER (PARTITION BY motivo, id_eleicao, id_cargo, id_parlamentar, codigo_ibge)
            THEN 'substituida'
        ELSE 'carregada'
    END AS destino
FROM checked
