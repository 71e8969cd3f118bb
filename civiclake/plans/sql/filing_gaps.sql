WITH filings AS (
    SELECT 'financas' AS tema, codigo_ibge, ano, true AS filed FROM financas
    UNION
    SELECT tema, codigo_ibge, ano, true FROM setoriais
),
expected AS (
    SELECT codigo_ibge, due.tema, due.ano
    FROM (SELECT codigo_ibge, unnest((SELECT list(DISTINCT struct_pack(tema, ano)) FROM filings)) AS due FROM municipios)
)
SELECT codigo_ibge, tema, list(ano ORDER BY ano) FILTER (filed IS NULL) AS anos_faltantes,
    count(filed) AS anos_entregues, max(ano) FILTER (filed) AS ultimo_ano
FROM expected LEFT JOIN filings USING (codigo_ibge, tema, ano)
GROUP BY codigo_ibge, tema
HAVING count(filed) < count(*)
