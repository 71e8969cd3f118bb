WITH memberships AS (
    SELECT id_parlamentar, unnest(filiacoes) AS f, generate_subscripts(filiacoes, 1) AS place FROM pessoas
),
periods AS (
    SELECT *, coalesce(f.data_filiacao, DATE '-infinity') AS began, coalesce(f.data_desfiliacao, DATE 'infinity') AS ended
    FROM memberships
)
SELECT id_parlamentar, place::INTEGER AS posicao, f.sigla_partido, f.data_filiacao, f.data_desfiliacao,
    if(ended < began, 'invertido', 'sobreposto') AS problema
FROM periods AS own
WHERE ended < began OR EXISTS (
    FROM periods
    WHERE id_parlamentar = own.id_parlamentar AND (began, place) < (own.began, own.place)
        AND own.began < least(ended, own.ended)
)
