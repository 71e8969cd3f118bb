WITH filings AS (
    SELECT * FROM financas WHERE id IN (SELECT max(id) FROM financas GROUP BY codigo_ibge, ano)
)
SELECT codigo_ibge, ano,
    TRY_CAST(round(100::HUGEINT * receita_total / nullif(populacao_ref, 0)) / 100 AS DECIMAL(12, 2))
        AS receita_per_capita,
    TRY_CAST(round(100::HUGEINT * despesa_total / nullif(populacao_ref, 0)) / 100 AS DECIMAL(12, 2))
        AS despesa_per_capita,
    TRY_CAST(round(1000000::HUGEINT * despesa_saude / nullif(100 * despesa_total, 0)) / 100 AS DECIMAL(5, 2))
        AS pct_saude,
    TRY_CAST(round(1000000::HUGEINT * despesa_educacao / nullif(100 * despesa_total, 0)) / 100 AS DECIMAL(5, 2))
        AS pct_educacao,
    TRY_CAST(round(1000000::HUGEINT * despesa_pessoal / nullif(100 * rcl, 0)) / 100 AS DECIMAL(5, 2))
        AS pct_pessoal_rcl,
    CASE WHEN rcl > 0 THEN 100 * despesa_pessoal > 54 * rcl WHEN rcl < 0 THEN 100 * despesa_pessoal < 54 * rcl END
        AS acima_limite,
    receita_total - despesa_total AS resultado
FROM (SELECT *, receita_corrente_liquida AS rcl FROM filings)
