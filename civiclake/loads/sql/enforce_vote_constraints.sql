WITH copies AS (
    SELECT id, count(*) AS linhas FROM votacao GROUP BY id
),
violations AS (
    SELECT id, 'chave' AS motivo FROM copies WHERE linhas > 1
    UNION ALL
    SELECT id, 'cargo' FROM votacao WHERE NOT EXISTS (FROM dimensoes WHERE tabela = 'cargo' AND codigo = codigo_cargo)
    UNION ALL
    SELECT id, 'eleicao' FROM votacao
    WHERE NOT EXISTS (FROM dimensoes WHERE tabela = 'eleicao' AND ano = ano_eleicao AND tipo = tipo_eleicao)
    UNION ALL
    SELECT id, 'fonte' FROM votacao
    WHERE id_fonte IS NOT NULL AND id_fonte NOT IN (SELECT id FROM dimensoes WHERE tabela = 'fonte')
    UNION ALL
    SELECT id, 'municipio' FROM votacao ANTI JOIN municipios USING (codigo_ibge)
    UNION ALL
    SELECT id, 'partido' FROM votacao
    WHERE NOT EXISTS (FROM dimensoes WHERE tabela = 'partido' AND sigla = sigla_partido)
    UNION ALL
    SELECT id, 'pessoa' FROM votacao ANTI JOIN pessoas USING (id_parlamentar)
    UNION ALL
    SELECT id, 'votos' FROM votacao WHERE votos IS NULL
)
SELECT id, list(motivo ORDER BY motivo) AS motivos, linhas
FROM (SELECT DISTINCT * FROM violations) AS found JOIN copies USING (id)
GROUP BY id, linhas
