WITH works AS (
    SELECT DISTINCT ON (id_obra_externo, codigo_ibge) * FROM obras
    WHERE id_obra_externo IS NOT NULL AND codigo_ibge IS NOT NULL
    ORDER BY data_referencia DESC, id DESC
),
usable AS (
    SELECT * FROM municipios
    WHERE len(flatten(geom)) > 0 AND list_bool_and([
        coalesce(len(ring) >= 4 AND ring[1] = ring[-1] AND list_count([v[1] + v[2] FOR v IN ring]) = len(ring), false)
        FOR ring IN flatten(geom)
    ])
),
polygons AS (
    SELECT codigo_ibge, unnest(geom) AS shape, generate_subscripts(geom, 1) AS part FROM usable
),
rings AS (
    SELECT codigo_ibge, part, unnest(shape) AS vertices, generate_subscripts(shape, 1) AS ring FROM polygons
),
edges AS (
    SELECT codigo_ibge, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT codigo_ibge, part, ring, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b FROM rings)
),
offsets AS (
    SELECT id, edges.codigo_ibge, part, ring, (y1 > lat) <> (y2 > lat) AS spans,
        lon - x1 AS px, lat - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
        least(1, greatest(0, coalesce((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS along
    FROM (SELECT id, longitude::DOUBLE AS lon, latitude::DOUBLE AS lat FROM works) AS points
    JOIN edges ON lat BETWEEN least(y1, y2) - 1e-8 AND greatest(y1, y2) + 1e-8
),
tested AS (
    SELECT id, codigo_ibge, part, ring, count(*) FILTER (spans AND px > py * dx / nullif(dy, 0)) % 2 = 1 AS inside,
        min(sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)) AS distance
    FROM offsets
    GROUP BY ALL
),
covering AS (
    SELECT id, codigo_ibge FROM tested
    GROUP BY id, codigo_ibge, part
    HAVING min(distance) <= 1e-9 OR (bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1))
)
SELECT id_obra_externo, codigo_ibge, codigo_localizado,
    CASE
        WHEN longitude IS NULL OR latitude IS NULL THEN 'sem_coordenada'
        WHEN codigo_localizado = codigo_ibge THEN 'confere'
        WHEN codigo_localizado <> codigo_ibge THEN 'diverge'
        ELSE 'fora'
    END AS resultado
FROM works LEFT JOIN (SELECT id, min(codigo_ibge) AS codigo_localizado FROM covering GROUP BY id) AS found USING (id)
