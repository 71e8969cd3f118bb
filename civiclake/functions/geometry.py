"""Column expressions for multipolygons stored as nested arrays: polygon, ring, vertex, [longitude, latitude].

The first ring of a polygon is its exterior ring and the remaining rings are holes. Winding order is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

MULTIPOLYGON = "array<array<array<array<double>>>>"
POINT = "struct<lon:double,lat:double>"
EARTH_RADIUS_KM = 6371.0
# Order of the Hilbert curve: each axis is divided into 2 ** _HILBERT_BITS cells of roughly 40 metres.
_HILBERT_BITS = 20


def is_valid_geometry(geom: str) -> Column:
    """Check that a geometry has at least one ring and that every ring is closed, with four or more finite vertices."""
    is_finite = "abs(get(vertex, 0)) + abs(get(vertex, 1)) < double('infinity')"
    is_closed = "slice(get(ring, 0), 1, 2) = slice(try_element_at(ring, -1), 1, 2)"
    is_valid_ring = (
        f"size(ring) >= 4 AND {is_closed} AND forall(ring, vertex -> {is_finite})"
    )
    return expr(
        f"coalesce(size(flatten({geom})) > 0 AND forall(flatten({geom}), ring -> {is_valid_ring}), false)"
    )


def bounding_box(vertices: str) -> dict[str, Column]:
    """Return `lon_min`, `lat_min`, `lon_max` and `lat_max` for an array of vertices."""
    return {
        f"{axis}_{bound}": expr(
            f"array_{bound}(transform({vertices}, vertex -> get(vertex, {index})))"
        )
        for bound in ("min", "max")
        for index, axis in enumerate(("lon", "lat"))
    }


def intersects_bbox(window: Sequence[float]) -> Column:
    """Check whether a row's `bounding_box` overlaps or touches `window`, given as (west, south, east, north)."""
    west, south, east, north = (f"{float(bound)!r}D" for bound in window)
    return expr(
        f"lon_max >= {west} AND lon_min <= {east} AND lat_max >= {south} AND lat_min <= {north}"
    )


def hilbert_index(lon: str, lat: str) -> Column:
    """Return a point's index on a global Hilbert curve. Points with nearby indexes are spatially close."""
    grid_size = 1 << _HILBERT_BITS
    x, y = (
        f"bigint(least(greatest(({axis} + 180) / 360 * {grid_size}, 0), {grid_size - 1}))"
        for axis in (lon, lat)
    )
    x_bit = "(shiftright(p.x, bit) & 1)"
    y_bit = "(shiftright(p.y, bit) & 1)"
    # Each bit selects a quadrant. Both lower quadrants swap x and y, and the lower right one also reflects them.
    step = f"""named_struct(
        'x', if({y_bit} = 1, p.x, p.y ^ -{x_bit}), 'y', if({y_bit} = 1, p.y, p.x ^ -{x_bit}),
        'along', 4 * p.along + ((3 * {x_bit}) ^ {y_bit})
    )"""
    initial_state = f"named_struct('x', {x}, 'y', {y}, 'along', 0L)"
    return expr(
        f"aggregate(sequence({_HILBERT_BITS - 1}, 0), {initial_state}, (p, bit) -> {step}).along"
    )


def great_circle_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) "
        f"+ cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )
