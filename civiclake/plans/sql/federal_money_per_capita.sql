WITH works AS (
    SELECT DISTINCT ON (id_obra_externo, codigo_ibge) * FROM obras
    WHERE id_obra_externo IS NOT NULL AND codigo_ibge IS NOT NULL
    ORDER BY data_referencia DESC, id DESC
),
paid AS (
    SELECT codigo_ibge, ano_loa AS ano, sum(valor_pago) AS total FROM emendas WHERE codigo_ibge IS NOT NULL GROUP BY ALL
),
begun AS (
    SELECT codigo_ibge, year(data_inicio)::SMALLINT AS ano, sum(valor_total) AS total
    FROM works WHERE data_inicio IS NOT NULL
    GROUP BY ALL
),
money AS (
    SELECT codigo_ibge, ano, coalesce(paid.total, 0)::DECIMAL(25, 2) AS emendas_pagas,
        coalesce(begun.total, 0)::DECIMAL(25, 2) AS obras_iniciadas
    FROM paid FULL JOIN begun USING (codigo_ibge, ano)
)
SELECT money.*, populacao, (emendas_pagas + obras_iniciadas)::DOUBLE / populacao AS por_habitante
FROM money
LEFT JOIN LATERAL (
    SELECT populacao_total AS populacao, ano_referencia FROM demografia
    WHERE codigo_ibge = money.codigo_ibge AND ano_referencia <= money.ano AND populacao_total > 0
    ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
    LIMIT 1
) AS known ON true
