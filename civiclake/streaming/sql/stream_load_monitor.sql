SELECT id_fonte, inicio, count(*) AS execucoes, count(*) FILTER (status = 'Falha') AS falhas,
    sum(coalesce(registros_erros, 0))::BIGINT AS registros_erros, falhas >= 3 AND falhas >= execucoes / 2 AS alerta
FROM (SELECT *, executado_em::DATE - unnest(range(7))::INTEGER AS inicio FROM controle_carga)
WHERE inicio IS NOT NULL
GROUP BY id_fonte, inicio
