WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY codigo_ibge ORDER BY id) + 99) // 100 AS pagina
    FROM emendas SEMI JOIN municipios USING (codigo_ibge)
)
SELECT codigo_ibge, pagina, max(pagina) OVER (PARTITION BY codigo_ibge) AS paginas,
    list(struct_pack(id, ano_loa, tipo_emenda, valor_pago) ORDER BY id) AS emendas
FROM paged
GROUP BY codigo_ibge, pagina
