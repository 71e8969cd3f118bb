WITH elections AS (
    SELECT DISTINCT ON (ano, tipo) * FROM dimensoes WHERE tabela = 'eleicao' ORDER BY id
),
memberships AS (
    SELECT id_parlamentar, unnest(filiacoes) AS f, generate_subscripts(filiacoes, 1) AS place FROM pessoas
)
SELECT DISTINCT ON (c.id) c.id, c.id_parlamentar, data_1turno AS data_eleicao, c.sigla_partido,
    f.sigla_partido AS sigla_filiacao, f.data_filiacao, f.sigla_partido = c.sigla_partido AS confere
FROM candidaturas AS c
LEFT JOIN elections ON ano = ano_eleicao AND tipo = tipo_eleicao
LEFT JOIN memberships AS m ON m.id_parlamentar = c.id_parlamentar AND data_1turno IS NOT NULL
    AND coalesce(f.data_filiacao <= data_1turno, true) AND coalesce(data_1turno < f.data_desfiliacao, true)
ORDER BY f.data_filiacao DESC NULLS LAST, place DESC
