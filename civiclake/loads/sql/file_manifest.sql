SELECT id, id_fonte, nome_arquivo, octet_length(conteudo) AS tamanho, sha256(conteudo) AS hash_arquivo,
    CASE conteudo = lag(conteudo) OVER (PARTITION BY id_fonte, nome_arquivo ORDER BY id)
        WHEN true THEN 'igual' WHEN false THEN 'alterado' ELSE 'novo'
    END AS mudanca,
    min(id) OVER (PARTITION BY conteudo) AS primeiro_id
FROM arquivos
