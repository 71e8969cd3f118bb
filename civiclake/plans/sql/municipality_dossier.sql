WITH works AS (
    SELECT DISTINCT ON (id_obra_externo, codigo_ibge) * FROM obras
    WHERE id_obra_externo IS NOT NULL AND codigo_ibge IS NOT NULL
    ORDER BY data_referencia DESC, id DESC
)
SELECT codigo_ibge, nome,
    coalesce((
        SELECT list(struct_pack(id, ano, receita_total, despesa_total) ORDER BY id)
        FROM financas WHERE codigo_ibge = m.codigo_ibge
    ), []) AS financas,
    coalesce((
        SELECT list(struct_pack(id, ano_referencia, fonte_dado, populacao_total) ORDER BY id)
        FROM demografia WHERE codigo_ibge = m.codigo_ibge
    ), []) AS demografia,
    coalesce((
        SELECT list(struct_pack(id, ano_loa, tipo_emenda, valor_pago) ORDER BY id)
        FROM emendas WHERE codigo_ibge = m.codigo_ibge
    ), []) AS emendas,
    coalesce((
        SELECT list(struct_pack(id, id_obra_externo, status) ORDER BY id)
        FROM works WHERE codigo_ibge = m.codigo_ibge
    ), []) AS obras
FROM municipios AS m
