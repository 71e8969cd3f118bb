WITH snapshots AS (
    SELECT DISTINCT ON (id_obra_externo, codigo_ibge, data_referencia) * FROM obras
    WHERE id_obra_externo IS NOT NULL AND codigo_ibge IS NOT NULL
    ORDER BY id DESC
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY id_obra_externo, codigo_ibge ORDER BY data_referencia)
        - row_number() OVER (PARTITION BY id_obra_externo, codigo_ibge, status, valor_total ORDER BY data_referencia)
            AS run
    FROM snapshots
),
periods AS (
    SELECT id_obra_externo, codigo_ibge, status, valor_total, run, min(data_referencia) AS inicio FROM runs GROUP BY ALL
)
SELECT id_obra_externo, codigo_ibge, row_number() OVER timeline::INTEGER AS versao, status, valor_total,
    inicio, lead(inicio) OVER timeline AS fim
FROM periods
WINDOW timeline AS (PARTITION BY id_obra_externo, codigo_ibge ORDER BY inicio)
