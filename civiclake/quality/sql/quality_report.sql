WITH results AS (
    SELECT 'municipios' AS tabela, 'nome' AS coluna, 'not_null' AS regra, count(*) - count(nome) AS falhas
    FROM municipios
    UNION ALL
    SELECT 'pessoas' AS tabela, 'nome_completo' AS coluna, 'not_null' AS regra, count(*) - count(nome_completo) AS falhas
    FROM pessoas
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'id_parlamentar' AS coluna, 'not_null' AS regra, count(*) - count(id_parlamentar) AS falhas
    FROM candidaturas
    UNION ALL
    SELECT 'votacao' AS tabela, 'codigo_ibge' AS coluna, 'not_null' AS regra, count(*) - count(codigo_ibge) AS falhas
    FROM votacao
    UNION ALL
    SELECT 'votacao' AS tabela, 'votos' AS coluna, 'not_null' AS regra, count(*) - count(votos) AS falhas
    FROM votacao
    UNION ALL
    SELECT 'emendas' AS tabela, 'tipo_emenda' AS coluna, 'not_null' AS regra, count(*) - count(tipo_emenda) AS falhas
    FROM emendas
    UNION ALL
    SELECT 'obras' AS tabela, 'codigo_ibge' AS coluna, 'not_null' AS regra, count(*) - count(codigo_ibge) AS falhas
    FROM obras
    UNION ALL
    SELECT 'municipios' AS tabela, 'codigo_ibge' AS coluna, 'unique' AS regra, count(*) AS falhas
    FROM (SELECT codigo_ibge FROM municipios GROUP BY ALL HAVING count(codigo_ibge) > 1)
    UNION ALL
    SELECT 'votacao' AS tabela, 'id' AS coluna, 'unique' AS regra, count(*) AS falhas
    FROM (SELECT id FROM votacao GROUP BY ALL HAVING count(id) > 1)
    UNION ALL
    SELECT 'emendas' AS tabela, 'id' AS coluna, 'unique' AS regra, count(*) AS falhas
    FROM (SELECT id FROM emendas GROUP BY ALL HAVING count(id) > 1)
    UNION ALL
    SELECT 'obras' AS tabela, 'id' AS coluna, 'unique' AS regra, count(*) AS falhas
    FROM (SELECT id FROM obras GROUP BY ALL HAVING count(id) > 1)
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'codigo_ibge' AS coluna, 'relationships' AS regra, count(codigo_ibge) AS falhas
    FROM candidaturas WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'votacao' AS tabela, 'codigo_ibge' AS coluna, 'relationships' AS regra, count(codigo_ibge) AS falhas
    FROM votacao WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'obras' AS tabela, 'codigo_ibge' AS coluna, 'relationships' AS regra, count(codigo_ibge) AS falhas
    FROM obras WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'financas' AS tabela, 'codigo_ibge' AS coluna, 'relationships' AS regra, count(codigo_ibge) AS falhas
    FROM financas WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'demografia' AS tabela, 'codigo_ibge' AS coluna, 'relationships' AS regra, count(codigo_ibge) AS falhas
    FROM demografia WHERE codigo_ibge NOT IN (SELECT codigo_ibge FROM municipios)
    UNION ALL
    SELECT 'candidaturas' AS tabela, 'id_parlamentar' AS coluna, 'relationships' AS regra, count(id_parlamentar) AS falhas
    FROM candidaturas WHERE id_parlamentar NOT IN (SELECT id_parlamentar FROM pessoas)
    UNION ALL
    SELECT 'pessoas' AS tabela, 'genero' AS coluna, 'accepted_values' AS regra, count(DISTINCT genero) AS falhas
    FROM pessoas WHERE genero NOT IN ('Masculino', 'Feminino', 'Não Informado')
    UNION ALL
    SELECT 'financas' AS tabela, 'capag' AS coluna, 'accepted_values' AS regra, count(DISTINCT capag) AS falhas
    FROM financas WHERE capag NOT IN ('A', 'B', 'C', 'D')
    UNION ALL
    SELECT 'controle_carga' AS tabela, 'status' AS coluna, 'accepted_values' AS regra, count(DISTINCT status) AS falhas
    FROM controle_carga WHERE status NOT IN ('Sucesso', 'Falha', 'Parcial')
    UNION ALL
    SELECT 'municipios' AS tabela, 'area_km2' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM municipios WHERE area_km2 NOT BETWEEN 0 AND 200000
    UNION ALL
    SELECT 'obras' AS tabela, 'pct_execucao_fisica' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM obras WHERE pct_execucao_fisica NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'demografia' AS tabela, 'idhm' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM demografia WHERE idhm NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'demografia' AS tabela, 'gini' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM demografia WHERE gini NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'votacao' AS tabela, 'votos' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM votacao WHERE votos < 0
    UNION ALL
    SELECT 'emendas' AS tabela, 'valor_empenhado' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM emendas WHERE valor_empenhado < 0
    UNION ALL
    SELECT 'emendas' AS tabela, 'valor_pago' AS coluna, 'accepted_range' AS regra, count(*) AS falhas
    FROM emendas WHERE valor_pago < 0
)
SELECT *, CASE WHEN falhas = 0 THEN 'pass' WHEN coluna IN ('genero', 'capag') THEN 'warn' ELSE 'error' END AS status
FROM results
