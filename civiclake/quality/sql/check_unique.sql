WITH held AS (
    SELECT 'municipios' AS tabela, 'codigo_ibge' AS coluna, codigo_ibge::VARCHAR AS valor FROM municipios
    UNION ALL
    SELECT 'pessoas' AS tabela, 'id_parlamentar' AS coluna, id_parlamentar::VARCHAR AS valor FROM pessoas
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM candidaturas
    UNION ALL
    SELECT 'votacao' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM votacao
    UNION ALL
    SELECT 'emendas' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM emendas
    UNION ALL
    SELECT 'obras' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM obras
    UNION ALL
    SELECT 'financas' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM financas
    UNION ALL
    SELECT 'demografia' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM demografia
    UNION ALL
    SELECT 'setoriais' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM setoriais
    UNION ALL
    SELECT 'controle_carga' AS tabela, 'id' AS coluna, id::VARCHAR AS valor FROM controle_carga
    UNION ALL
    SELECT tabela, 'sigla' AS coluna, sigla AS valor FROM dimensoes WHERE tabela IN ('uf', 'fonte')
)
SELECT *, count(*) AS linhas FROM held WHERE valor IS NOT NULL GROUP BY ALL HAVING linhas > 1
