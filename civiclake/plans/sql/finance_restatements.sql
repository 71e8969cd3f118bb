SELECT id, coluna, codigo_ibge, ano, lag(id) OVER filed AS id_anterior, lag(depois) OVER filed AS antes, depois,
    depois - antes AS diferenca
FROM financas UNPIVOT INCLUDE NULLS (depois FOR coluna IN (
    receita_total, receita_corrente_liquida, receita_tributaria, receita_transferencias, despesa_total,
    despesa_pessoal, despesa_investimento, despesa_saude, despesa_educacao, divida_consolidada
))
WINDOW filed AS (PARTITION BY codigo_ibge, ano, coluna ORDER BY id)
QUALIFY id_anterior IS NOT NULL AND antes IS DISTINCT FROM depois
