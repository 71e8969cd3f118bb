WITH traced AS (
    SELECT *, min(id) OVER (
        PARTITION BY ano_loa, numero_emenda, tipo_emenda, id_parlamentar, nome_autor, codigo_ibge, nome_municipio,
            codigo_uf, codigo_funcao, valor_empenhado, valor_pago, situacao, beneficiario_cnpj
    ) AS primeiro_id
    FROM emendas
)
SELECT primeiro_id, max(id) AS ultimo_id, ano_loa, numero_emenda, codigo_ibge, count(*) AS reenvios,
    sum(valor_empenhado)::DECIMAL(25, 2) AS empenhado_repetido, sum(valor_pago)::DECIMAL(25, 2) AS pago_repetido
FROM traced
WHERE id > primeiro_id
GROUP BY ALL
