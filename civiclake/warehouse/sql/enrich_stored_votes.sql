SELECT id, ano_eleicao, turno, codigo_cargo, codigo_ibge, zona_eleitoral, votos, id_parlamentar,
    nome_completo, genero, grau_instrucao,
    (ano_eleicao - year(data_nascimento))::INT AS idade, codigo_ibge = naturalidade_ibge AS terra_natal
FROM votacao LEFT JOIN pessoas USING (id_parlamentar)
