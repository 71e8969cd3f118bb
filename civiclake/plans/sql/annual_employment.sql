WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
used AS (
    SELECT * FROM (SELECT codigo_ibge, ano, mes, unidade, emprego.* FROM reports WHERE tema = 'emprego')
    QUALIFY rank() OVER (PARTITION BY codigo_ibge, ano, unidade ORDER BY mes IS NOT NULL) = 1
),
series AS (
    SELECT codigo_ibge, ano, unidade, sum(admissoes) AS admissoes, sum(desligamentos) AS desligamentos,
        first(estoque_empregos ORDER BY estoque_empregos IS NULL, mes DESC) AS estoque_empregos,
        count(mes) AS month_count
    FROM used
    GROUP BY ALL
)
SELECT codigo_ibge, ano,
    sum(admissoes)::BIGINT AS admissoes,
    sum(desligamentos)::BIGINT AS desligamentos,
    sum(estoque_empregos)::BIGINT AS estoque_empregos,
    count(*) AS unidades, count(*) FILTER (month_count = 0) AS unidades_anuais
FROM series
GROUP BY ALL
