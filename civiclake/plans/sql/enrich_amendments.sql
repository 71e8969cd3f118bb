WITH entries AS (
    SELECT DISTINCT ON (tabela, codigo) * FROM dimensoes ORDER BY id
)
SELECT e.id, ano_loa, e.codigo_ibge, m.nome AS municipio, state.sigla AS uf, area.nome AS regiao,
    purpose.nome AS funcao, coalesce(nome_completo, nome_autor) AS autor, valor_pago
FROM emendas AS e
LEFT JOIN municipios AS m ON m.codigo_ibge = e.codigo_ibge
LEFT JOIN pessoas USING (id_parlamentar)
LEFT JOIN entries AS state
    ON state.tabela = 'uf' AND state.codigo = if(m.codigo_ibge IS NULL, e.codigo_uf, m.codigo_uf)
LEFT JOIN entries AS area ON area.tabela = 'regiao' AND area.codigo = state.codigo_regiao
LEFT JOIN entries AS purpose ON purpose.tabela = 'funcao' AND purpose.codigo = codigo_funcao
