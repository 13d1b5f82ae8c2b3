"""Planar polygon measures written as Spark higher-order-function expressions.

A geometry column has type ARRAY<ARRAY<ARRAY<STRUCT<x, y>>>>: parts, rings,
vertices. Ring 0 of a part is its exterior, the others are holes. Every measure
is evaluated row by row inside Spark, with no Python worker and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
GEOM_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cross(o, a, b) -> Column:
    """z of (a - o) x (b - o); positive for a left turn."""
    return (a["x"] - o["x"]) * (b["y"] - o["y"]) - (a["y"] - o["y"]) * (b["x"] - o["x"])


def ring_stats(ring) -> Column:
    """struct<a, cx, cy>: signed area (counter-clockwise positive) and centroid of one ring.

    Coordinates are taken relative to the first vertex so the shoelace sum keeps
    its precision for small rings far from the origin.
    """
    ring = _c(ring)
    n = F.size(ring)
    o = F.get(ring, F.lit(0))

    def term(p, i):
        q = F.get(ring, (i + 1) % n)
        x1, y1 = p["x"] - o["x"], p["y"] - o["y"]
        x2, y2 = q["x"] - o["x"], q["y"] - o["y"]
        c = x1 * y2 - x2 * y1
        return F.struct(c.alias("c"), ((x1 + x2) * c).alias("sx"), ((y1 + y2) * c).alias("sy"))

    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    sums = F.aggregate(
        F.transform(ring, term),
        zero,
        lambda acc, t: F.struct(
            (acc["c"] + t["c"]).alias("c"), (acc["sx"] + t["sx"]).alias("sx"), (acc["sy"] + t["sy"]).alias("sy")
        ),
    )
    a2 = sums["c"]
    return F.struct(
        (a2 / 2.0).alias("a"),
        (o["x"] + F.try_divide(sums["sx"], a2 * 3.0)).alias("cx"),
        (o["y"] + F.try_divide(sums["sy"], a2 * 3.0)).alias("cy"),
    )


def geom_rings(geom) -> Column:
    """Flat array of struct<sign, a, cx, cy>: sign is 1 for exteriors and -1 for holes."""
    geom = _c(geom)
    return F.flatten(
        F.transform(
            geom,
            lambda part: F.transform(
                part,
                lambda ring, j: F.struct(
                    F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
                    ring_stats(ring).alias("s"),
                ),
            ),
        )
    )


def geom_area(geom) -> Column:
    """Exterior areas minus hole areas, summed over parts, whatever the winding."""
    return F.aggregate(geom_rings(geom), F.lit(0.0), lambda acc, r: acc + r["sign"] * F.abs(r["s"]["a"]))


def geom_centroid(geom) -> Column:
    """Area-weighted centroid struct<x, y> of the region (holes subtracted, parts added)."""
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    m = F.aggregate(
        geom_rings(geom),
        zero,
        lambda acc, r: F.struct(
            (acc["w"] + r["sign"] * F.abs(r["s"]["a"])).alias("w"),
            (acc["mx"] + F.coalesce(r["sign"] * F.abs(r["s"]["a"]) * r["s"]["cx"], F.lit(0.0))).alias("mx"),
            (acc["my"] + F.coalesce(r["sign"] * F.abs(r["s"]["a"]) * r["s"]["cy"], F.lit(0.0))).alias("my"),
        ),
    )
    return F.struct(F.try_divide(m["mx"], m["w"]).alias("x"), F.try_divide(m["my"], m["w"]).alias("y"))


def geom_vertices(geom) -> Column:
    """Every vertex of every ring, closing vertices included."""
    return F.flatten(F.flatten(_c(geom)))


def geom_vertex_count(geom) -> Column:
    """All vertices, closing ones included; 0 for a NULL geometry."""
    return F.when(_c(geom).isNull(), F.lit(0)).otherwise(F.size(geom_vertices(geom))).cast("int")


def geom_bounds(geom) -> Column:
    """struct<min_x, min_y, max_x, max_y> over all vertices."""
    v = geom_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def _chain(points) -> Column:
    """One monotone chain of Andrew's algorithm over points sorted along the sweep.

    Each step keeps the stack up to the highest vertex that still makes a strict
    left turn with the new point, which is exactly what repeated popping leaves.
    """
    empty = F.array_repeat(F.lit(None).cast(POINT_TYPE), 0)

    def push(st, p):
        n = F.size(st)
        tops = F.sequence(F.greatest(n - 1, F.lit(1)), F.lit(1), F.lit(-1))
        good = F.filter(tops, lambda t: cross(F.get(st, t - 1), F.get(st, t), p) > 0)
        keep = F.coalesce(F.get(good, F.lit(0)) + 1, F.least(n, F.lit(1)))
        return F.concat(F.slice(st, 1, keep), F.array(p))

    return F.aggregate(points, empty, push)


def _bound(value, body) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: From this many points on, those inside the extreme points of eight directions are dropped before a hull is built.
MANY_POINTS = 24


def _outer_points(points) -> Column:
    """Without the points strictly inside the octagon of the extreme points; none of them is a corner of the hull."""
    directions = [(0, -1), (1, -1), (1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1)]

    def extreme(dx, dy):
        return F.array_max(F.transform(points, lambda p: F.struct((dx * p["x"] + dy * p["y"]).alias("reach"), p["x"].alias("x"), p["y"].alias("y"))))

    def kept(corners):
        pairs = [(F.get(corners, F.lit(i)), F.get(corners, F.lit((i + 1) % 8))) for i in range(8)]

        def outside(p):
            held = F.lit(False)
            for a, b in pairs:
                same = (a["x"] == b["x"]) & (a["y"] == b["y"])
                held = held | (~same & (cross(a, b, p) <= 0))
            return held

        return F.filter(points, outside)

    return _bound(F.array(*[extreme(dx, dy) for dx, dy in directions]), kept)


def convex_hull(points) -> Column:
    """Convex hull of an array of struct<x, y>.

    Corners run counter-clockwise from the least x (then least y), the first is
    not repeated and collinear vertices are dropped. One or two distinct points
    come back as they are.
    """

    def around(pts):
        ends = lambda lower: _bound(_chain(F.reverse(pts)), lambda upper: F.concat(F.slice(lower, 1, F.size(lower) - 1), F.slice(upper, 1, F.size(upper) - 1)))
        return F.when(F.size(pts) <= 2, pts).otherwise(_bound(_chain(pts), ends))

    few = lambda pts: F.when(F.size(pts) < MANY_POINTS, pts).otherwise(_outer_points(pts))
    return _bound(_bound(F.array_sort(F.array_distinct(_c(points))), few), around)


def close_ring(ring) -> Column:
    """Repeat the first vertex at the end, as GeoJSON requires."""
    ring = _c(ring)
    return F.when(F.size(ring) > 0, F.concat(ring, F.array(F.get(ring, F.lit(0)))))
