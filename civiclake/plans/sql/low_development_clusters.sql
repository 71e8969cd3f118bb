WITH RECURSIVE scores AS (
    SELECT DISTINCT ON (codigo_ibge) codigo_ibge, idhm, ano_referencia
    FROM demografia JOIN municipios USING (codigo_ibge)
    WHERE idhm BETWEEN 0 AND 1
    ORDER BY ano_referencia DESC, list_position(['Censo', 'Estimativa', 'PNAD'], fonte_dado) NULLS LAST, id DESC
),
low AS (
    SELECT codigo_ibge, idhm, geom FROM scores JOIN municipios USING (codigo_ibge) WHERE idhm < 0.7
),
polygons AS (
    SELECT codigo_ibge, unnest(geom) AS shape, generate_subscripts(geom, 1) AS part FROM low
),
rings AS (
    SELECT codigo_ibge, part, unnest(shape) AS vertices, generate_subscripts(shape, 1) AS ring FROM polygons
),
edges AS (
    SELECT codigo_ibge, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT codigo_ibge, part, ring, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b FROM rings)
),
borders AS (
    SELECT codigo_ibge, list_sort([[x1, y1], [x2, y2]]) AS segment FROM edges
    WHERE x1 + y1 + x2 + y2 IS NOT NULL AND [x1, y1] <> [x2, y2]
),
neighbours AS (
    SELECT DISTINCT a.codigo_ibge AS place, b.codigo_ibge AS other
    FROM borders AS a JOIN borders AS b USING (segment)
    WHERE a.codigo_ibge <> b.codigo_ibge
),
reached AS (
    SELECT codigo_ibge AS origin, codigo_ibge AS place FROM low
    UNION
    SELECT origin, other FROM reached JOIN neighbours USING (place)
)
SELECT codigo_ibge, idhm, min(place) AS grupo, count(*) AS tamanho,
    (SELECT count(*) FROM neighbours WHERE neighbours.place = codigo_ibge) AS vizinhos
FROM low JOIN reached ON origin = codigo_ibge
GROUP BY codigo_ibge, idhm
