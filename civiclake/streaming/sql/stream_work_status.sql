WITH works AS (
    SELECT DISTINCT ON (id_obra_externo, codigo_ibge) * FROM obras
    WHERE id_obra_externo IS NOT NULL AND codigo_ibge IS NOT NULL
    ORDER BY data_referencia DESC, id DESC
),
firsts AS (
    SELECT id_obra_externo, codigo_ibge, min(data_referencia) AS primeira_referencia,
        min(data_referencia) FILTER (status = 'Paralisada') AS primeira_paralisacao
    FROM obras
    GROUP BY ALL
)
SELECT id_obra_externo, codigo_ibge, data_referencia, status, valor_executado, pct_execucao_fisica,
    primeira_referencia, primeira_paralisacao
FROM works JOIN firsts USING (id_obra_externo, codigo_ibge)
