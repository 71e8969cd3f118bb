WITH paid AS (
    SELECT ano_loa, codigo_ibge, count(*) AS total_emendas, sum(valor_pago)::DECIMAL(25, 2) AS total_pago
    FROM emendas WHERE codigo_ibge IS NOT NULL
    GROUP BY ALL
)
SELECT ano_loa, codigo_ibge,
    (SELECT count(*) + 1 FROM paid WHERE ano_loa = own.ano_loa AND total_pago > own.total_pago)::INTEGER AS posicao,
    total_emendas, total_pago
FROM paid AS own
WHERE total_pago IS NOT NULL
    AND (SELECT count(*) FROM paid WHERE ano_loa = own.ano_loa AND total_pago > own.total_pago) < 10
