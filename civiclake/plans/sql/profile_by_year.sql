WITH panel AS (
    SELECT codigo_ibge, unnest(range(2018, 2026))::SMALLINT AS ano FROM municipios
)
SELECT panel.*, populacao_total, idhm, ano_referencia AS ano_dado_demografico,
    receita_total, capag, filing.ano AS ano_dado_financeiro
FROM panel
LEFT JOIN LATERAL (
    SELECT * FROM demografia WHERE codigo_ibge = panel.codigo_ibge AND ano_referencia <= panel.ano
    ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
    LIMIT 1
) AS people ON true
LEFT JOIN LATERAL (
    SELECT * FROM financas WHERE codigo_ibge = panel.codigo_ibge AND ano <= panel.ano ORDER BY ano DESC, id DESC LIMIT 1
) AS filing ON true
