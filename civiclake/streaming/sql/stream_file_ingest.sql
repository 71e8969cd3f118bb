SELECT id, id_fonte, nome_arquivo, recebido_em, octet_length(conteudo) AS tamanho, sha256(conteudo) AS hash_arquivo
FROM arquivos AS f
WHERE NOT EXISTS (FROM arquivos WHERE id < f.id AND id_fonte = f.id_fonte AND nome_arquivo = f.nome_arquivo)
