WITH terms AS (
    SELECT *, unnest(mandatos) AS t, generate_subscripts(mandatos, 1) AS posicao FROM pessoas
),
days AS (
    SELECT make_date(ano, 1, 1) AS data FROM range(2017, 2026) AS years(ano)
)
SELECT data, id_parlamentar, posicao::INTEGER AS posicao, nome_completo,
    t.codigo_cargo, t.codigo_uf, t.codigo_ibge, t.sigla_partido,
    count(*) OVER (PARTITION BY data, t.codigo_cargo, t.codigo_uf, t.codigo_ibge) AS ocupantes
FROM terms JOIN days ON coalesce(t.inicio_mandato <= data, true) AND coalesce(data < t.fim_mandato, true)
WHERE t.situacao = 'Exercício'
