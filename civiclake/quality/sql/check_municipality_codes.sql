SELECT codigo_ibge, codigo_uf, regexp_full_match(codigo_ibge, '[0-9]{7}') AS bem_formado,
    if(bem_formado, TRY_CAST(left(codigo_ibge, 2) AS SMALLINT), NULL) AS prefixo_uf,
    if(bem_formado, right(codigo_ibge, 5), NULL) AS codigo_local,
    prefixo_uf = codigo_uf AS uf_confere,
    codigo_ibge BETWEEN '1100015' AND '5300108' AS na_faixa,
    codigo_uf IN (SELECT codigo FROM dimensoes WHERE tabela = 'uf') AS uf_existe
FROM municipios
