WITH outside AS (
    SELECT 'municipios' AS tabela, 'area_km2' AS coluna, codigo_ibge::VARCHAR AS chave, area_km2 AS valor
    FROM municipios WHERE area_km2 NOT BETWEEN 0 AND 200000
    UNION ALL
    SELECT 'obras' AS tabela, 'pct_execucao_fisica' AS coluna, id::VARCHAR AS chave, pct_execucao_fisica AS valor
    FROM obras WHERE pct_execucao_fisica NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'demografia' AS tabela, 'idhm' AS coluna, id::VARCHAR AS chave, idhm AS valor
    FROM demografia WHERE idhm NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'demografia' AS tabela, 'gini' AS coluna, id::VARCHAR AS chave, gini AS valor
    FROM demografia WHERE gini NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'votacao' AS tabela, 'votos' AS coluna, id::VARCHAR AS chave, votos AS valor
    FROM votacao WHERE votos < 0
    UNION ALL
    SELECT 'emendas' AS tabela, 'valor_empenhado' AS coluna, id::VARCHAR AS chave, valor_empenhado AS valor
    FROM emendas WHERE valor_empenhado < 0
    UNION ALL
    SELECT 'emendas' AS tabela, 'valor_pago' AS coluna, id::VARCHAR AS chave, valor_pago AS valor
    FROM emendas WHERE valor_pago < 0
    UNION ALL
    SELECT 'dimensoes' AS tabela, 'ano' AS coluna, id::VARCHAR AS chave, ano AS valor
    FROM dimensoes WHERE ano NOT BETWEEN 1998 AND 2030
    UNION ALL
    SELECT 'setoriais' AS tabela, 'valor' AS coluna, id::VARCHAR AS chave, transferencia.valor AS valor
    FROM setoriais WHERE transferencia.valor < 0 AND tema = 'transferencia'
)
SELECT tabela, coluna, chave, valor::DECIMAL(19, 4) AS valor, count(*) AS linhas FROM outside GROUP BY ALL
