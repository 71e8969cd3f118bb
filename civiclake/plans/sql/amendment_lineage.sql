SELECT e.id, e.id_fonte, data_carga, sigla AS fonte, orgao, frequencia, run.id AS id_carga, executado_em, arquivo_origem
FROM emendas AS e
LEFT JOIN dimensoes ON tabela = 'fonte' AND dimensoes.id = e.id_fonte
LEFT JOIN LATERAL (
    SELECT * FROM controle_carga WHERE id_fonte = e.id_fonte AND tabela_destino = 'fato_emenda' AND status = 'Sucesso'
    ORDER BY executado_em DESC NULLS LAST, id DESC LIMIT 1
) AS run ON true
