WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
schools AS (
    SELECT codigo_ibge, ano, escola.* FROM reports WHERE tema = 'escola' AND mes IS NULL
)
SELECT codigo_ibge, ano, count(*) AS total_escolas,
    count(*) FILTER (dependencia = 'Municipal') AS escolas_municipais,
    count(*) FILTER (dependencia = 'Estadual') AS escolas_estaduais,
    count(*) FILTER (dependencia = 'Federal') AS escolas_federais,
    count(*) FILTER (dependencia = 'Privada') AS escolas_privadas,
    sum(list_sum([matriculas_creche, matriculas_pre_escola, matriculas_fundamental, matriculas_medio, matriculas_eja]))
        ::BIGINT AS matriculas_total,
    sum(matriculas_creche)::BIGINT AS matriculas_creche,
    sum(matriculas_pre_escola)::BIGINT AS matriculas_pre_escola,
    sum(matriculas_fundamental)::BIGINT AS matriculas_fundamental,
    sum(matriculas_medio)::BIGINT AS matriculas_medio,
    sum(matriculas_eja)::BIGINT AS matriculas_eja,
    sum(total_docentes)::BIGINT AS total_docentes
FROM schools
GROUP BY ALL
