WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
used AS (
    SELECT * FROM (SELECT codigo_ibge, ano, mes, unidade, transferencia.* FROM reports WHERE tema = 'transferencia')
    WHERE tipo_transferencia IS NOT NULL AND valor IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY codigo_ibge, ano, unidade, tipo_transferencia ORDER BY mes IS NOT NULL) = 1
),
series AS (
    SELECT codigo_ibge, ano, unidade, tipo_transferencia, sum(valor) AS valor, count(mes) AS month_count
    FROM used
    GROUP BY ALL
)
SELECT codigo_ibge, ano, tipo_transferencia, sum(valor)::DECIMAL(25, 2) AS valor, count(*) AS programas,
    count(*) FILTER (month_count BETWEEN 1 AND 11) AS incompletos
FROM series
GROUP BY ALL
