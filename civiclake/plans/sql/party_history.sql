WITH elections AS (
    SELECT DISTINCT ON (ano, tipo) * FROM dimensoes WHERE tabela = 'eleicao' ORDER BY id
),
snapshots AS (
    SELECT id_parlamentar, data_1turno AS dia, last(sigla_partido ORDER BY c.id) AS sigla_partido
    FROM candidaturas AS c JOIN elections ON ano = ano_eleicao AND tipo = tipo_eleicao
    WHERE data_1turno IS NOT NULL AND id_parlamentar IS NOT NULL AND sigla_partido IS NOT NULL
    GROUP BY ALL
),
switches AS (
    SELECT *,
        sigla_partido IS DISTINCT FROM lag(sigla_partido) OVER (PARTITION BY id_parlamentar ORDER BY dia) AS switched
    FROM snapshots
)
SELECT id_parlamentar, versao::INTEGER AS versao, sigla_partido, min(dia) AS inicio,
    lead(min(dia)) OVER (PARTITION BY id_parlamentar ORDER BY versao) AS fim, count(*) AS eleicoes
FROM (SELECT *, sum(switched::INTEGER) OVER (PARTITION BY id_parlamentar ORDER BY dia) AS versao FROM switches)
GROUP BY id_parlamentar, versao, sigla_partido
