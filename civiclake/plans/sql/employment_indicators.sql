WITH reports AS (
    SELECT DISTINCT * FROM setoriais
    WHERE id IN (SELECT max(id) FROM setoriais GROUP BY tema, codigo_ibge, ano, mes, unidade)
),
jobs AS (
    SELECT codigo_ibge, ano, mes, emprego.*,
        if(emprego.estoque_empregos IS NULL, NULL, emprego.massa_salarial) AS paired_payroll,
        if(emprego.massa_salarial IS NULL, NULL, emprego.estoque_empregos) AS paired_jobs
    FROM reports WHERE tema = 'emprego'
)
SELECT codigo_ibge, ano, mes, 'CAGED' AS fonte_dado,
    sum(admissoes)::BIGINT AS admissoes,
    sum(desligamentos)::BIGINT AS desligamentos,
    (sum(admissoes) - sum(desligamentos))::BIGINT AS saldo_emprego
FROM jobs WHERE mes IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT codigo_ibge, ano, mes, 'RAIS' AS fonte_dado,
    sum(estoque_empregos)::BIGINT AS estoque_empregos,
    sum(massa_salarial)::DECIMAL(25, 2) AS massa_salarial,
    TRY_CAST(round(100::HUGEINT * sum(paired_payroll) / nullif(sum(paired_jobs), 0)) / 100 AS DECIMAL(10, 2))
        AS salario_medio,
    count(*) AS total_estabelecimentos
FROM jobs WHERE mes IS NULL
GROUP BY ALL
