WITH records AS (
    SELECT *, CASE WHEN length(digits) BETWEEN 1 AND 11 THEN lpad(digits, 11, '0') END AS tax_key
    FROM (SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM pessoas)
)
SELECT min(id_parlamentar) AS id_parlamentar, sha256(min(tax_key)) AS cpf_hash,
    first(nome_completo ORDER BY nome_completo IS NULL, id_fonte, records.id_parlamentar) AS nome_completo,
    first(titulo_eleitor ORDER BY titulo_eleitor IS NULL, id_fonte, records.id_parlamentar) AS titulo_eleitor,
    first(data_nascimento ORDER BY data_nascimento IS NULL, id_fonte, records.id_parlamentar) AS data_nascimento,
    first(genero ORDER BY genero IS NULL, id_fonte, records.id_parlamentar) AS genero,
    first(grau_instrucao ORDER BY grau_instrucao IS NULL, id_fonte, records.id_parlamentar) AS grau_instrucao,
    first(naturalidade_ibge ORDER BY naturalidade_ibge IS NULL, id_fonte, records.id_parlamentar) AS naturalidade_ibge,
    count(*) AS registros, count(DISTINCT id_fonte) AS fontes
FROM records
GROUP BY coalesce(tax_key, 'record ' || records.id_parlamentar)
