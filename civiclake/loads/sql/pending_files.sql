WITH newest AS (
    SELECT *, sha256(conteudo) AS hash_arquivo FROM arquivos
    WHERE id IN (SELECT max(id) FROM arquivos GROUP BY id_fonte, nome_arquivo)
)
SELECT f.id, f.id_fonte, nome_arquivo, f.hash_arquivo, count(run.id) AS tentativas,
    CASE WHEN tentativas = 0 THEN 'novo' WHEN bool_or(status = 'Sucesso') THEN 'alterado' ELSE 'repetir' END AS motivo
FROM newest AS f LEFT JOIN controle_carga AS run ON run.id_fonte = f.id_fonte AND arquivo_origem = nome_arquivo
GROUP BY f.id, f.id_fonte, nome_arquivo, f.hash_arquivo
HAVING count(*) FILTER (status = 'Sucesso' AND run.hash_arquivo = f.hash_arquivo) = 0
