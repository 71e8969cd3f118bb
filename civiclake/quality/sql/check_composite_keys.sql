WITH held AS (
    SELECT 'financas' AS regra, [codigo_ibge, ano::VARCHAR] AS chave, id FROM financas
    UNION ALL
    SELECT 'demografia', [codigo_ibge, ano_referencia::VARCHAR, fonte_dado], id FROM demografia
    UNION ALL
    SELECT tema, [codigo_ibge, ano::VARCHAR], id FROM setoriais WHERE tema = 'gestao'
    UNION ALL
    SELECT tabela, [ano::VARCHAR, tipo], id FROM dimensoes WHERE tabela = 'eleicao'
    UNION ALL
    SELECT tabela, [sigla, vigencia_inicio::VARCHAR], id FROM dimensoes WHERE tabela = 'partido'
)
SELECT regra, chave, count(*) AS linhas, min(id) AS primeiro_id, max(id) AS ultimo_id
FROM held
WHERE list_count(chave) = len(chave)
GROUP BY ALL
HAVING linhas > 1
