WITH works AS (
    SELECT DISTINCT ON (id_obra_externo, codigo_ibge) * FROM obras
    WHERE id_obra_externo IS NOT NULL AND codigo_ibge IS NOT NULL
    ORDER BY data_referencia DESC, id DESC
)
SELECT id_obra_externo, codigo_ibge, status, pct_execucao_fisica,
    TRY_CAST(round(1000000::HUGEINT * valor_executado / nullif(100 * valor_total, 0)) / 100 AS DECIMAL(5, 2))
        AS pct_execucao_financeira,
    pct_execucao_financeira - pct_execucao_fisica AS descompasso,
    (greatest(coalesce(data_conclusao, data_referencia), data_previsao_fim) - data_previsao_fim)::INTEGER AS dias_atraso
FROM works
