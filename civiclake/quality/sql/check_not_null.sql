WITH failures AS (
    SELECT 'pessoas' AS tabela, 'nome_completo' AS coluna, id_parlamentar AS id FROM pessoas
    WHERE nome_completo IS NULL
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'id_parlamentar' AS coluna, id AS id FROM candidaturas
    WHERE id_parlamentar IS NULL
    UNION ALL
    SELECT 'votacao' AS tabela, 'codigo_ibge' AS coluna, id AS id FROM votacao
    WHERE codigo_ibge IS NULL
    UNION ALL
    SELECT 'votacao' AS tabela, 'votos' AS coluna, id AS id FROM votacao
    WHERE votos IS NULL
    UNION ALL
    SELECT 'emendas' AS tabela, 'tipo_emenda' AS coluna, id AS id FROM emendas
    WHERE tipo_emenda IS NULL
    UNION ALL
    SELECT 'obras' AS tabela, 'codigo_ibge' AS coluna, id AS id FROM obras
    WHERE codigo_ibge IS NULL
    UNION ALL
    SELECT 'setoriais' AS tabela, 'tipo_transferencia' AS coluna, id AS id FROM setoriais
    WHERE transferencia.tipo_transferencia IS NULL AND tema = 'transferencia'
    UNION ALL
    SELECT 'setoriais' AS tabela, 'valor' AS coluna, id AS id FROM setoriais
    WHERE transferencia.valor IS NULL AND tema = 'transferencia'
)
SELECT *, count(*) AS linhas FROM failures GROUP BY ALL
