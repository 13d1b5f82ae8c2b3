"""Grow polygons by a distance: the region within ``d`` of each, with its exact area.

The boundary of a grown region consists of edges moved outwards by ``d`` and of arcs around corners.
Of each, only what no other edge comes nearer to than ``d`` is part of the boundary. An edge comes
too near along one stretch of a moved edge or an arc, so the pairs that are close (an equi-join on
cells) give stretches, and the gaps between these are what remains. Nothing else needs a test: a
point whose nearest edge is ``d`` away on its outer side is outside the polygon.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrid.functions.polygon import ring_stats
from citygrid.operators.grid import fence
from citygrid.operators.outline import outlines
from citygrid.session import checkpoint_df

TURN = 2 * math.pi
#: By how much, relative to the distance, an edge must be nearer to hide a moved edge; touching does not count.
TOUCH = 1e-11


def corners(polys: DataFrame) -> DataFrame:
    """Each edge (a, b) with the point ``c`` that follows, the region on its left, around an origin near the polygon."""
    origin = F.get(F.get(F.get(F.col("geom"), F.lit(0)), F.lit(0)), F.lit(0))
    parts = polys.select("group", origin.alias("o"), F.posexplode("geom").alias("part", "rings"))
    rings = parts.select("group", "o", F.posexplode("rings").alias("ring", "pts")).where(F.size("pts") > 0)
    before = lambda i: F.when(i > 0, F.get(F.col("pts"), i - 1)).otherwise(F.element_at("pts", -1))
    different = F.filter("pts", lambda p, i: p != before(i))
    rings = rings.withColumn("pts", F.when(F.size(different) > 0, different).otherwise(F.slice("pts", 1, 1)))
    inward = (ring_stats(F.col("pts"))["a"] > 0) == (F.col("ring") == 0)
    rings = rings.withColumn("pts", F.when(inward, F.col("pts")).otherwise(F.reverse("pts")))
    n = F.size("pts")

    def at(i):
        p = F.get(F.col("pts"), i % n)
        return F.struct((p["x"] - F.col("o.x")).alias("x"), (p["y"] - F.col("o.y")).alias("y"))

    edges = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(at(i).alias("a"), at(i + 1).alias("b"), at(i + 2).alias("c")))
    return rings.select("group", "o", F.explode(edges).alias("e")).select("group", "o", "e.*")


def hidden_on_line(pairs: DataFrame, d: float) -> DataFrame:
    """``low`` to ``high``, where the moved edge (mx, my, ux, uy) lies within ``d`` of the edge (x1, y1, vx, vy, size)."""
    d = d * (1 - TOUCH)
    rx, ry, ux, uy, vx, vy, size = (F.col(c) for c in ("rx", "ry", "ux", "uy", "vx", "vy", "size"))
    # where the edge's ends lie along the moved edge and beside it, and how the moved edge runs along the edge and across it
    pairs = fence(pairs.select("id", "length", "size", "ux", "uy", "vx", "vy", (F.col("x1") - F.col("mx")).alias("rx"), (F.col("y1") - F.col("my")).alias("ry")))
    pairs = pairs.select(
        "id", "length", "size", (rx * ux + ry * uy).alias("along"), (rx * uy - ry * ux).alias("beside"),
        (ux * vx + uy * vy).alias("cosine"), (uy * vx - ux * vy).alias("sine"), (-(rx * vx + ry * vy)).alias("begin"), (rx * vy - ry * vx).alias("side"),
    )
    pairs = fence(pairs)

    def disc(along, apart):
        half = F.when(F.abs(apart) < d, F.sqrt(d * d - apart * apart))
        return along - half, along + half

    def between(start, pace, low, high):
        held = F.when((start > low) & (start < high), math.inf)
        one, two = F.try_divide(low - start, pace), F.try_divide(high - start, pace)
        flat = F.abs(pace) < 1e-14
        return F.when(flat, -held).otherwise(F.least(one, two)), F.when(flat, held).otherwise(F.greatest(one, two))

    first = disc(F.col("along"), F.col("beside"))
    second = disc(F.col("along") + size * F.col("cosine"), F.col("beside") + size * F.col("sine"))
    inner = between(F.col("begin"), F.col("cosine"), F.lit(0.0), size) + between(F.col("side"), F.col("sine"), F.lit(-d), F.lit(d))
    names = ["p0", "p1", "q0", "q1", "a0", "a1", "b0", "b1"]
    pairs = fence(pairs.select("id", "length", *[c.alias(n) for c, n in zip((*first, *second, *inner), names)]))
    low, high = F.greatest("a0", "b0"), F.least("a1", "b1")
    strip = F.col("a0").isNotNull() & F.col("b0").isNotNull() & (low < high)
    return pairs.select("id", "length", F.least("p0", "q0", F.when(strip, low)).alias("low"), F.greatest("p1", "q1", F.when(strip, high)).alias("high"))


def hidden_on_arc(pairs: DataFrame, d: float) -> DataFrame:
    """The directions, from ``start`` on and ``wide`` far, in which the circle around (mx, my) lies within ``d`` of the edge."""
    vx, vy, size, side, begin = (F.col(c) for c in ("vx", "vy", "size", "side", "begin"))
    rx, ry = F.col("x1") - F.col("mx"), F.col("y1") - F.col("my")
    # ``side``: how far the edge's line lies to the right of its own direction
    pairs = fence(pairs.select("id", "length", "from", "vx", "vy", "size", (rx * vy - ry * vx).alias("side"), (rx * vx + ry * vy).alias("begin")))
    across, low, high = F.col("across"), F.col("low"), F.col("high")
    reach = F.sqrt(4 * d * d - side * side)
    first = F.when(side >= 0, begin).otherwise(-begin - size)
    pairs = fence(pairs.where(F.abs(side) < 2 * d).select(
        "id", "length", "from", F.abs(side).alias("across"), F.greatest(first, -reach).alias("low"), F.least(first + size, reach).alias("high"),
        F.when(side >= 0, F.atan2(-vx, vy)).otherwise(F.atan2(vx, -vy)).alias("facing"), "size",
    ))
    corner_size = 1e-9 * d
    # an edge without length is a lone point, which hides what others have around them but not its own circle
    elsewhere = across + F.abs(low) > corner_size
    pairs = pairs.where((low < high) | ((size == 0) & (low == high) & elsewhere))

    def end(s, at_corner):
        """The direction of an edge's end, seen from the centre, and how far to both sides it hides the circle."""
        far = F.sqrt(across * across + s * s)
        corner = far < corner_size
        return F.when(corner, at_corner).otherwise(F.atan2(s, across)), F.when(corner, math.pi / 2).otherwise(F.acos(F.least(far / (2 * d), F.lit(1.0))))

    foot = F.sqrt(F.greatest(2 * across * d - across * across, F.lit(0.0)))
    beside = F.acos(F.greatest(F.least((across - d) / d, F.lit(1.0)), F.lit(-1.0)))
    columns = [*end(low, math.pi / 2), *end(high, -math.pi / 2), foot, beside]
    pairs = fence(pairs.select("id", "length", "from", "facing", "low", "high", *[c.alias(n) for c, n in zip(columns, ("p", "p_wide", "q", "q_wide", "foot", "beside"))]))
    inside = lambda s: (low + corner_size < s) & (s < high - corner_size)
    right = F.greatest(F.expr("p + p_wide"), F.expr("q + q_wide"), F.when(inside(F.col("foot")), F.col("beside")))
    left = F.least(F.expr("p - p_wide"), F.expr("q - q_wide"), F.when(inside(-F.col("foot")), -F.col("beside")))
    return fence(pairs.select("id", "length", (F.col("facing") + left - F.col("from")).alias("start"), (right - left).alias("wide")))


def visible(pieces: DataFrame, hidden: DataFrame) -> DataFrame:
    """``pieces`` (``id``, ``length``, ...) once for each stretch ``t0`` to ``t1`` that no row (``id``, ``low``, ``high``) hides."""
    ends = pieces.select("id", F.col("length").alias("low"), F.col("length").alias("high"))
    order = Window.partitionBy("id").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    gaps = hidden.unionByName(ends).withColumn("t0", F.greatest(F.coalesce(F.max("high").over(order), F.lit(0.0)), F.lit(0.0)))
    return pieces.join(gaps.select("id", "t0", F.col("low").alias("t1")), "id").where("t1 - t0 > 1e-10 * length and t1 <= length")


def buffered(polys: DataFrame, d: float, quad_segments: int = 16) -> DataFrame:
    """(group, area, geometry) of the region within ``d`` of each polygon (``group``, ``geom``).

    ``area`` is exact; ``geometry`` has chords for arcs, ``quad_segments`` in a quarter circle. Parts and
    holes of a polygon must not overlap each other. Work grows with the edges times those within ``2 * d``.
    """
    c = corners(polys)
    size = F.sqrt(F.pow(F.col("b.x") - F.col("a.x"), 2) + F.pow(F.col("b.y") - F.col("a.y"), 2))
    c = checkpoint_df(c.withColumn("size", size))
    # edges are cut to at most ``unit`` so that each lies in a few cells of its polygon
    units = c.groupBy("group").agg(F.greatest(F.lit(2.0 * d), F.avg("size")).alias("unit"))
    c = c.join(units, "group")
    n = F.greatest(F.ceil(F.col("size") / F.col("unit")), F.lit(1)).cast("int")
    ahead = lambda side: F.coalesce(F.try_divide(F.col(f"b.{side}") - F.col(f"a.{side}"), F.col("size")), F.lit(float(side == "x")))  # a lone point looks right
    long = c.select("group", "o", "unit", "a", (F.col("size") / n).alias("size"), ahead("x").alias("vx"), ahead("y").alias("vy"), F.explode(F.sequence(F.lit(0), n - 1)).alias("k"))
    walls = long.select(
        "group", "o", "unit", "size", "vx", "vy",
        (F.col("a.x") + F.col("k") * F.col("size") * F.col("vx")).alias("x1"), (F.col("a.y") + F.col("k") * F.col("size") * F.col("vy")).alias("y1"),
    )
    x2, y2 = F.col("x1") + F.col("size") * F.col("vx"), F.col("y1") + F.col("size") * F.col("vy")

    def cell(low, high):
        return F.sequence(F.floor((low - F.col("unit")) / (2 * F.col("unit"))), F.floor((high + F.col("unit")) / (2 * F.col("unit"))))

    near = walls.withColumn("cx", F.explode(cell(F.least("x1", x2), F.greatest("x1", x2)))).withColumn("cy", F.explode(cell(F.least("y1", y2), F.greatest("y1", y2))))
    near = near.select("group", "cx", "cy", "x1", "y1", "vx", "vy", "size")

    def in_cell(df, x, y):
        return df.withColumn("cx", F.floor(x / (2 * F.col("unit")))).withColumn("cy", F.floor(y / (2 * F.col("unit"))))

    lines = walls.where("size > 0").select(
        "group", "o", "unit", F.col("size").alias("length"), F.col("vx").alias("ux"), F.col("vy").alias("uy"),
        (F.col("x1") + d * F.col("vy")).alias("mx"), (F.col("y1") - d * F.col("vx")).alias("my"),
    )
    middle = F.col("length") / 2
    lines = in_cell(lines, F.col("mx") + middle * F.col("ux"), F.col("my") + middle * F.col("uy"))
    lines = checkpoint_df(lines.withColumn("id", F.monotonically_increasing_id()))
    hidden = fence(hidden_on_line(lines.join(near, ["group", "cx", "cy"]), d)).where("high > 0 and low < length")
    straight = visible(lines, hidden.drop("length"))

    into = F.atan2(F.col("b.y") - F.col("a.y"), F.col("b.x") - F.col("a.x"))
    out = F.atan2(F.col("c.y") - F.col("b.y"), F.col("c.x") - F.col("b.x"))
    turn = out - into - TURN * F.floor((out - into) / TURN)
    sweep = F.when(F.col("size") == 0, TURN).when(turn <= math.pi * (1 + 1e-12), turn)  # a lone point has a whole circle
    arcs = c.select("group", "o", "unit", F.col("b.x").alias("mx"), F.col("b.y").alias("my"), (into - math.pi / 2).alias("from"), sweep.alias("length"))
    arcs = checkpoint_df(in_cell(arcs.where("length > 0"), F.col("mx"), F.col("my")).withColumn("id", F.monotonically_increasing_id()))
    hidden = hidden_on_arc(arcs.join(near, ["group", "cx", "cy"]), d).where("wide > 0")
    start = F.col("start") - TURN * F.floor(F.col("start") / TURN)
    again = F.array(*[F.struct((start - back).alias("low"), (start - back + F.col("wide")).alias("high")) for back in (0.0, TURN)])
    hidden = hidden.select("id", "length", F.inline(again)).where("high > 0 and low < length").drop("length")
    round_ = visible(arcs, hidden)

    point = lambda x, y: F.struct((F.col("o.x") + x).alias("x"), (F.col("o.y") + y).alias("y"))
    on_line = lambda t: (F.col("mx") + t * F.col("ux"), F.col("my") + t * F.col("uy"))
    on_arc = lambda t: (F.col("mx") + d * F.cos(F.col("from") + t), F.col("my") + d * F.sin(F.col("from") + t))
    t0, t1 = F.col("t0"), F.col("t1")
    (ax, ay), (bx, by) = on_line(t0), on_line(t1)
    straight = straight.select("group", ((ax * by - bx * ay) / 2).alias("area"), F.array(point(ax, ay)).alias("points"), point(bx, by).alias("end"))
    (ax, ay), (bx, by) = on_arc(t0), on_arc(t1)
    sector = (d * d * (t1 - t0) + F.col("mx") * (by - ay) - F.col("my") * (bx - ax)) / 2
    chords = F.ceil((t1 - t0) / (math.pi / 2 / quad_segments) - 1e-9).cast("int")
    chords = F.greatest(chords, F.lit(1))
    arc = F.transform(F.sequence(F.lit(0), chords - 1), lambda k: point(*on_arc(t0 + k * (t1 - t0) / chords)))
    pieces = straight.unionByName(round_.select("group", sector.alias("area"), arc.alias("points"), point(bx, by).alias("end")))
    pieces = checkpoint_df(pieces)
    first = F.get("points", F.lit(0))
    ends = [first["x"].alias("x1"), first["y"].alias("y1"), F.col("end.x").alias("x2"), F.col("end.y").alias("y2")]
    shapes = outlines(pieces.select("group", "points", *ends), tile=16 * d, tolerance=3e-5 * d)
    return pieces.groupBy("group").agg(F.sum("area").alias("area")).join(shapes, "group", "left")
