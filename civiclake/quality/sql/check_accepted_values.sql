WITH mandatos AS (
    SELECT term.situacao FROM (SELECT unnest(mandatos) AS term FROM pessoas)
),
unlisted AS (
    SELECT 'pessoas' AS tabela, 'genero' AS coluna, genero AS valor, 'warn' AS severidade FROM pessoas
    WHERE genero NOT IN ('Masculino', 'Feminino', 'Não Informado')
    UNION ALL
    SELECT 'emendas' AS tabela, 'tipo_emenda' AS coluna, tipo_emenda AS valor, 'warn' AS severidade FROM emendas
    WHERE tipo_emenda NOT IN ('Individual', 'Bancada', 'Comissão', 'Relator', 'Pix', 'Transferência Especial')
    UNION ALL
    SELECT 'obras' AS tabela, 'status' AS coluna, status AS valor, 'warn' AS severidade FROM obras
    WHERE status NOT IN ('Em licitação', 'Em execução', 'Concluída', 'Paralisada', 'Não iniciada', 'Cancelada')
    UNION ALL
    SELECT 'financas' AS tabela, 'capag' AS coluna, capag AS valor, 'warn' AS severidade FROM financas
    WHERE capag NOT IN ('A', 'B', 'C', 'D')
    UNION ALL
    SELECT 'controle_carga' AS tabela, 'status' AS coluna, status AS valor, 'error' AS severidade FROM controle_carga
    WHERE status NOT IN ('Sucesso', 'Falha', 'Parcial')
    UNION ALL
    SELECT 'dimensoes' AS tabela, 'situacao' AS coluna, situacao AS valor, 'error' AS severidade FROM dimensoes
    WHERE situacao NOT IN ('Ativo', 'Extinto', 'Incorporado')
    UNION ALL
    SELECT 'dimensoes' AS tabela, 'esfera' AS coluna, esfera AS valor, 'error' AS severidade FROM dimensoes
    WHERE esfera NOT IN ('Municipal', 'Estadual', 'Federal')
    UNION ALL
    SELECT 'dimensoes' AS tabela, 'abrangencia' AS coluna, abrangencia AS valor, 'error' AS severidade FROM dimensoes
    WHERE abrangencia NOT IN ('Município', 'Estado', 'Nacional')
    UNION ALL
    SELECT 'mandatos' AS tabela, 'situacao' AS coluna, situacao AS valor, 'error' AS severidade FROM mandatos
    WHERE situacao NOT IN ('Exercício', 'Licenciado', 'Cassado', 'Renunciou', 'Falecido', 'Suplente')
)
SELECT *, count(*) AS linhas FROM unlisted GROUP BY ALL
