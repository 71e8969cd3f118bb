WITH schools AS (
    SELECT codigo_ibge, ano, unnest(escola) FROM setoriais
    WHERE tema = 'escola' AND mes IS NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_ibge, ano, unidade ORDER BY id DESC) = 1
), census AS (
    SELECT codigo_ibge, ano, count(*) AS total_escolas,
        sum(list_sum([
            matriculas_creche, matriculas_pre_escola, matriculas_fundamental, matriculas_medio, matriculas_eja
        ]))::BIGINT AS matriculas_total,
        sum(total_docentes)::BIGINT AS total_docentes
    FROM schools GROUP BY ALL
), results AS (
    SELECT * EXCLUDE (id, id_fonte, data_carga) FROM avaliacoes
    QUALIFY id = max(id) OVER (PARTITION BY codigo_ibge, ano)
)
SELECT *, coalesce(ideb_anos_iniciais < 0 OR ideb_anos_iniciais > 10, false) AS ideb_fora_da_faixa
FROM census FULL JOIN results USING (codigo_ibge, ano)
WHERE codigo_ibge IN (SELECT codigo_ibge FROM municipios)
