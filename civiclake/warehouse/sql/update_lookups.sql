SELECT tabela, particao::INTEGER AS particao, count(*) AS linhas, sum(valor) AS total
FROM (
    SELECT 'votacao' AS tabela, codigo_cargo AS particao, votos::DECIMAL(19, 4) AS valor FROM votacao
    UNION ALL SELECT 'emendas', codigo_funcao, valor_pago::DECIMAL(19, 4) FROM emendas
    UNION ALL SELECT 'municipios', NULL, area_km2::DECIMAL(19, 4) FROM municipios
)
GROUP BY ALL
