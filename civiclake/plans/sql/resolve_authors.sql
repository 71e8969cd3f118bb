WITH bearers AS (
    SELECT trim(regexp_replace(strip_accents(lower(nome_completo)), '\s+', ' ', 'g')) AS name,
        list(id_parlamentar) AS ids
    FROM pessoas
    GROUP BY ALL
)
SELECT id, nome_autor, coalesce(p.id_parlamentar, if(len(ids) = 1, ids[1], NULL)) AS id_parlamentar,
    CASE
        WHEN p.id_parlamentar IS NOT NULL THEN 'informado'
        WHEN ids IS NULL THEN 'desconhecido'
        WHEN len(ids) = 1 THEN 'nome'
        ELSE 'ambiguo'
    END AS resolucao
FROM emendas AS e
LEFT JOIN pessoas AS p ON p.id_parlamentar = e.id_parlamentar
LEFT JOIN bearers ON name <> '' AND name = trim(regexp_replace(strip_accents(lower(nome_autor)), '\s+', ' ', 'g'))
