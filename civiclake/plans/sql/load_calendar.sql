WITH days AS (
    SELECT unnest(generate_series(min(executado_em)::DATE, max(executado_em)::DATE, INTERVAL 1 DAY))::DATE AS data
    FROM controle_carga
)
SELECT data, year(data)::SMALLINT AS ano, month(data)::SMALLINT AS mes, quarter(data)::SMALLINT AS trimestre,
    ((month(data) + 5) // 6)::SMALLINT AS semestre, (isodow(data) % 7)::SMALLINT AS dia_semana,
    [
        'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'
    ][month(data)] AS nome_mes,
    strftime(data, '%Y-%m') AS ano_mes, count(id) AS execucoes, count(*) FILTER (status = 'Falha') AS falhas,
    coalesce(sum(registros_brutos), 0)::BIGINT AS registros_brutos
FROM days LEFT JOIN controle_carga ON executado_em::DATE = data
GROUP BY data
