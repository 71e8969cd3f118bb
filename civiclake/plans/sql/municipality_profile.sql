WITH entries AS (
    SELECT DISTINCT ON (tabela, codigo) * FROM dimensoes ORDER BY id
)
SELECT m.codigo_ibge, m.nome, state.sigla AS uf, state.nome AS estado, area.nome AS regiao, area_km2, capital,
    populacao_total,
    TRY_CAST(round(100000::HUGEINT * pib_total / nullif(populacao_total, 0)) / 100 AS DECIMAL(12, 2))
        AS pib_per_capita,
    idhm, gini, ano_referencia AS ano_dado_demografico,
    receita_total, despesa_total, capag, filing.ano AS ano_dado_financeiro,
    gestao.nome_prefeito, gestao.partido_prefeito, gestao.total_vereadores
FROM municipios AS m
JOIN entries AS state ON state.tabela = 'uf' AND state.codigo = m.codigo_uf
JOIN entries AS area ON area.tabela = 'regiao' AND area.codigo = state.codigo_regiao
LEFT JOIN (
    SELECT DISTINCT ON (codigo_ibge) * FROM demografia
    ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
) AS people USING (codigo_ibge)
LEFT JOIN (SELECT DISTINCT ON (codigo_ibge) * FROM financas ORDER BY ano DESC, id DESC) AS filing USING (codigo_ibge)
LEFT JOIN (
    SELECT DISTINCT ON (codigo_ibge) * FROM setoriais WHERE tema = 'gestao' ORDER BY ano DESC, id DESC
) AS town_hall USING (codigo_ibge)
