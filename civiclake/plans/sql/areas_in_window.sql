WITH usable AS (
    SELECT * FROM municipios
    WHERE len(flatten(geom)) > 0 AND list_bool_and([
        coalesce(len(ring) >= 4 AND ring[1] = ring[-1] AND list_count([v[1] + v[2] FOR v IN ring]) = len(ring), false)
        FOR ring IN flatten(geom)
    ])
),
boxes AS (
    SELECT codigo_ibge, nome, min(v[1]) AS lon_min, min(v[2]) AS lat_min, max(v[1]) AS lon_max, max(v[2]) AS lat_max
    FROM (SELECT codigo_ibge, nome, unnest(flatten(flatten(geom))) AS v FROM usable)
    GROUP BY ALL
)
SELECT *, lon_min >= -59.75 AND lon_max <= -57.25 AND lat_min >= -19.85 AND lat_max <= -19.35 AS contido
FROM boxes
WHERE NOT (lon_max < -59.75 OR lon_min > -57.25 OR lat_max < -19.85 OR lat_min > -19.35)
