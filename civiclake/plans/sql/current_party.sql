WITH memberships AS (
    SELECT id_parlamentar, unnest(filiacoes) AS f, generate_subscripts(filiacoes, 1) AS place FROM pessoas
),
held AS (
    SELECT DISTINCT ON (id_parlamentar) * FROM memberships
    WHERE coalesce(f.data_filiacao <= DATE '2025-12-31', true)
        AND coalesce(DATE '2025-12-31' < f.data_desfiliacao, true)
    ORDER BY f.data_filiacao DESC NULLS LAST, place DESC
),
parties AS (
    SELECT DISTINCT ON (sigla) * FROM dimensoes
    WHERE tabela = 'partido' AND coalesce(vigencia_inicio <= DATE '2025-12-31', true)
        AND coalesce(DATE '2025-12-31' < vigencia_fim, true)
    ORDER BY vigencia_inicio DESC NULLS LAST, id
)
SELECT id_parlamentar, f.sigla_partido, f.data_filiacao, parties.id AS partido_atual_id, parties.nome AS partido
FROM pessoas LEFT JOIN held USING (id_parlamentar) LEFT JOIN parties ON sigla = f.sigla_partido
