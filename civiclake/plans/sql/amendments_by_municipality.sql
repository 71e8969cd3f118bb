SELECT codigo_ibge, ano_loa, count(*) AS total_emendas,
    sum(valor_empenhado)::DECIMAL(25, 2) AS total_empenhado, sum(valor_pago)::DECIMAL(25, 2) AS total_pago,
    len(list_distinct(list(id_parlamentar))) AS total_parlamentares,
    len(list_distinct(list(tipo_emenda))) AS tipos_emenda
FROM emendas
GROUP BY codigo_ibge, ano_loa
HAVING codigo_ibge IS NOT NULL
