WITH orphans AS (
    SELECT 'candidaturas' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM candidaturas
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'votacao' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM votacao
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'emendas' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM emendas
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'obras' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM obras
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'financas' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM financas
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'demografia' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM demografia
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'setoriais' AS tabela, 'codigo_ibge' AS coluna, id, codigo_ibge::VARCHAR AS valor FROM setoriais
    WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'id_parlamentar' AS coluna, id, id_parlamentar::VARCHAR AS valor FROM candidaturas
    WHERE id_parlamentar NOT IN (SELECT id_parlamentar FROM pessoas)
    UNION ALL
    SELECT 'votacao' AS tabela, 'id_parlamentar' AS coluna, id, id_parlamentar::VARCHAR AS valor FROM votacao
    WHERE id_parlamentar NOT IN (SELECT id_parlamentar FROM pessoas)
    UNION ALL
    SELECT 'emendas' AS tabela, 'id_parlamentar' AS coluna, id, id_parlamentar::VARCHAR AS valor FROM emendas
    WHERE id_parlamentar NOT IN (SELECT id_parlamentar FROM pessoas)
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'codigo_cargo' AS coluna, id, codigo_cargo::VARCHAR AS valor FROM candidaturas
    WHERE codigo_cargo NOT IN (SELECT codigo FROM dimensoes WHERE tabela = 'cargo')
    UNION ALL
    SELECT 'votacao' AS tabela, 'codigo_cargo' AS coluna, id, codigo_cargo::VARCHAR AS valor FROM votacao
    WHERE codigo_cargo NOT IN (SELECT codigo FROM dimensoes WHERE tabela = 'cargo')
    UNION ALL
    SELECT 'emendas' AS tabela, 'codigo_funcao' AS coluna, id, codigo_funcao::VARCHAR AS valor FROM emendas
    WHERE codigo_funcao NOT IN (SELECT codigo FROM dimensoes WHERE tabela = 'funcao')
)
SELECT *, count(*) AS linhas FROM orphans WHERE valor IS NOT NULL GROUP BY ALL
