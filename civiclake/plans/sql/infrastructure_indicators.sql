WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
water AS (
    SELECT codigo_ibge, ano,
        sum(atendidos_agua) FILTER (populacao_area IS NOT NULL) AS agua,
        sum(populacao_area) FILTER (atendidos_agua IS NOT NULL) AS base_agua,
        sum(atendidos_esgoto) FILTER (populacao_area IS NOT NULL) AS esgoto,
        sum(populacao_area) FILTER (atendidos_esgoto IS NOT NULL) AS base_esgoto
    FROM (SELECT codigo_ibge, ano, saneamento.* FROM reports WHERE tema = 'saneamento' AND mes IS NULL)
    GROUP BY ALL
),
power AS (
    SELECT codigo_ibge, ano,
        sum(consumidores_energia)::BIGINT AS consumidores_energia,
        sum(consumo_energia_mwh)::DECIMAL(22, 2) AS consumo_energia_mwh
    FROM (SELECT codigo_ibge, ano, energia.* FROM reports WHERE tema = 'energia' AND mes IS NULL)
    GROUP BY ALL
),
phones AS (
    SELECT codigo_ibge, ano,
        sum(acessos_banda_larga)::BIGINT AS acessos_banda_larga,
        sum(acessos_movel)::BIGINT AS acessos_movel,
        max(cobertura_4g) AS cobertura_4g, max(cobertura_5g) AS cobertura_5g
    FROM (SELECT codigo_ibge, ano, telecom.* FROM reports WHERE tema = 'telecom' AND mes IS NULL)
    GROUP BY ALL
)
SELECT codigo_ibge, ano,
    TRY_CAST(round(10000::HUGEINT * agua / nullif(base_agua, 0)) / 100 AS DECIMAL(5, 2)) AS cobertura_agua,
    TRY_CAST(round(10000::HUGEINT * esgoto / nullif(base_esgoto, 0)) / 100 AS DECIMAL(5, 2)) AS cobertura_esgoto,
    consumidores_energia, consumo_energia_mwh, acessos_banda_larga, acessos_movel, cobertura_4g, cobertura_5g
FROM water FULL JOIN power USING (codigo_ibge, ano) FULL JOIN phones USING (codigo_ibge, ano)
