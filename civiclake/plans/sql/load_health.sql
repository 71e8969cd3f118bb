WITH summary AS (
    SELECT id_fonte, tabela_destino, count(*) AS execucoes,
        count(*) FILTER (status = 'Falha') AS falhas, count(*) FILTER (status = 'Parcial') AS parciais,
        sum(registros_erros) FILTER (registros_brutos IS NOT NULL)
            / nullif(sum(registros_brutos) FILTER (registros_erros IS NOT NULL), 0) AS taxa_erros,
        avg(duracao_segundos) AS duracao_media, max(executado_em) FILTER (status = 'Sucesso') AS ultimo_sucesso
    FROM controle_carga
    GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM controle_carga
    WHERE id_fonte = s.id_fonte AND tabela_destino = s.tabela_destino AND status = 'Falha'
        AND (ultimo_sucesso IS NULL OR executado_em > ultimo_sucesso)
) AS falhas_desde
FROM summary AS s
