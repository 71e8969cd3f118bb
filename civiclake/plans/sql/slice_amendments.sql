SELECT id, codigo_ibge, ano_loa, tipo_emenda, situacao, id_parlamentar, valor_empenhado, valor_pago
FROM emendas JOIN municipios USING (codigo_ibge)
WHERE capital AND ano_loa BETWEEN 2022 AND 2024
    AND tipo_emenda IN ('Individual', 'Pix') AND situacao IN ('Paga', 'Empenhada')
