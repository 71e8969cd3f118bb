WITH senators AS (
    SELECT id_parlamentar FROM candidaturas WHERE codigo_cargo = 5 AND situacao_turno = 'Eleito'
), vertices AS (
    SELECT codigo_ibge, area_km2, unnest(flatten(flatten(geom))) AS v FROM municipios
    WHERE list_bool_and([
        coalesce(len(ring) >= 4 AND ring[1] = ring[-1] AND list_count([v[1] + v[2] FOR v IN ring]) = len(ring), false)
        FOR ring IN flatten(geom)
    ])
), votes AS (
    SELECT *, id::VARCHAR AS chave, votos::DECIMAL(19, 4) AS valor FROM votacao
), amendments AS (
    SELECT *, id::VARCHAR AS chave, valor_pago::DECIMAL(19, 4) AS valor FROM emendas
), found (busca, tabela, chave, codigo_ibge, valor) AS (
    SELECT 'janela', 'municipios', codigo_ibge, codigo_ibge, area_km2::DECIMAL(19, 4) FROM vertices
    GROUP BY codigo_ibge, area_km2
    HAVING max(v[1]) >= -59.75 AND min(v[1]) <= -57.25 AND max(v[2]) >= -19.85 AND min(v[2]) <= -19.35
    UNION ALL SELECT 'pessoa', 'votacao', chave, codigo_ibge, valor FROM votes WHERE id_parlamentar IN (FROM senators)
    UNION ALL SELECT 'pessoa', 'emendas', chave, codigo_ibge, valor FROM amendments
    WHERE id_parlamentar IN (FROM senators)
    UNION ALL SELECT 'partido', 'votacao', chave, codigo_ibge, valor FROM votes
    WHERE sigla_partido IN (SELECT sigla FROM dimensoes WHERE tabela = 'partido' AND situacao = 'Incorporado')
    UNION ALL SELECT 'cargo', 'votacao', chave, codigo_ibge, valor FROM votes WHERE codigo_cargo = 3
    UNION ALL SELECT 'tipo', 'emendas', chave, codigo_ibge, valor FROM amendments WHERE tipo_emenda = 'Relator'
    UNION ALL SELECT 'funcao', 'emendas', chave, codigo_ibge, valor FROM amendments WHERE codigo_funcao = 53
)
SELECT busca, tabela, chave, count(*) AS linhas, min(codigo_ibge) AS codigo_ibge, min(valor) AS valor
FROM found GROUP BY busca, tabela, chave
