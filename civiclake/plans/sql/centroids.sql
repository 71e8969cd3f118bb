WITH usable AS (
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
moments AS (
    SELECT codigo_ibge, part, ring, sum((x1 + x2) * (y2 - y1)) / 2 AS signed_area,
        sum((x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / 6 AS x_moment,
        sum((y1 * y1 + y1 * y2 + y2 * y2) * (x1 - x2)) / 6 AS y_moment
    FROM edges
    GROUP BY ALL
),
centres AS (
    SELECT codigo_ibge, sum(weight * x_moment) / sum(weight * signed_area) AS lon,
        sum(weight * y_moment) / sum(weight * signed_area) AS lat, sum(weight * signed_area) AS area_graus
    FROM (SELECT *, sign(signed_area) * if(ring = 1, 1, -1) AS weight FROM moments)
    GROUP BY codigo_ibge
    HAVING area_graus > 0
)
SELECT codigo_ibge, lon, lat, area_graus FROM municipios LEFT JOIN centres USING (codigo_ibge)
