"""Polygon overlay as Spark joins: union (dissolve) and pairwise intersection areas.

Polygons are given as rows (group, pid, geom). Every ring is oriented so the
polygon's interior lies on its left (exteriors counter-clockwise, holes
clockwise) and cut into edges. The boundary of a union or an intersection is
made of pieces of these edges:

1. Edges are spread over grid cells, and edges of different polygons of one
   group that share a cell are paired (an equi-join on group and cell).
2. Each edge is split where a partner crosses it and where a collinear partner
   overlaps it; an overlap also records the partner and whether it runs the
   same way.
3. The midpoint of every piece is located in the polygons of its group with
   the strict grid lookup: inside, on a shared edge, or outside each one.
4. Union: a piece survives when no other polygon holds its midpoint and no
   collinear partner runs the opposite way; of pieces shared in the same
   direction the lowest pid keeps its copy.
   Intersection of p and q: pieces of p inside q, pieces of q inside p, and
   pieces shared in the same direction (taken once, from p).

Areas then follow from Green's theorem as sums over surviving pieces, so no
polygon is ever assembled for a measurement. ``outline`` joins the pieces into
rings where the region itself is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from citygrid.functions.polygon import ring_stats
from citygrid.operators import grid
from citygrid.session import checkpoint_df

# Perpendicular distance, in coordinate units, under which two edges are collinear.
COLLINEAR_TOLERANCE = 1e-11


def oriented_edges(polys: DataFrame) -> DataFrame:
    """(group, pid, eid, x1, y1, x2, y2) with the interior on the left of every edge."""
    parts = polys.select("group", "pid", F.posexplode("geom").alias("part", "rings"))
    rings = parts.select("group", "pid", "part", F.posexplode("rings").alias("ring", "pts")).where(F.size("pts") > 1)
    area = ring_stats(F.col("pts"))["a"]
    ccw = area > 0
    want_ccw = F.col("ring") == 0
    pts = F.when(ccw == want_ccw, F.col("pts")).otherwise(F.reverse("pts"))
    rings = rings.select("group", "pid", "part", "ring", pts.alias("pts"))
    n = F.size("pts")
    seg = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.get(F.col("pts"), i).alias("a"), F.get(F.col("pts"), (i + 1) % n).alias("b")),
    )
    e = rings.select("group", "pid", "part", "ring", F.posexplode(seg).alias("k", "s"))
    e = e.select(
        "group", "pid",
        F.concat_ws(":", "part", "ring", "k").alias("eid"),
        F.col("s.a.x").alias("x1"), F.col("s.a.y").alias("y1"), F.col("s.b.x").alias("x2"), F.col("s.b.y").alias("y2"),
    )
    return e.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def _edge_cells(edges: DataFrame, s: float) -> DataFrame:
    c = edges.select(
        "*",
        F.explode(F.sequence(F.floor(F.least("x1", "x2") / s), F.floor(F.greatest("x1", "x2") / s))).alias("cx"),
        F.sequence(F.floor(F.least("y1", "y2") / s), F.floor(F.greatest("y1", "y2") / s)).alias("cys"),
    )
    return c.select("*", F.explode("cys").alias("cy")).drop("cys")


def _split_info(edges: DataFrame, s: float) -> DataFrame:
    """Per edge: split parameters and collinear overlaps with partners of other polygons."""
    cells = _edge_cells(edges, s)
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in ["group", "pid", "eid", "x1", "y1", "x2", "y2", "cx", "cy"]])
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in ["group", "pid", "eid", "x1", "y1", "x2", "y2", "cx", "cy"]])
    j = a.join(
        b,
        (F.col("a_group") == F.col("b_group")) & (F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy"))
        & (F.col("a_pid") != F.col("b_pid")),
    ).dropDuplicates(["a_pid", "a_eid", "b_pid", "b_eid"])
    ax, ay = F.col("a_x2") - F.col("a_x1"), F.col("a_y2") - F.col("a_y1")
    bx, by = F.col("b_x2") - F.col("b_x1"), F.col("b_y2") - F.col("b_y1")
    wx, wy = F.col("b_x1") - F.col("a_x1"), F.col("b_y1") - F.col("a_y1")
    alen2 = ax * ax + ay * ay
    alen = F.sqrt(alen2)
    c1 = ax * wy - ay * wx
    c2 = ax * (F.col("b_y2") - F.col("a_y1")) - ay * (F.col("b_x2") - F.col("a_x1"))
    collinear = (F.abs(c1) / alen <= COLLINEAR_TOLERANCE) & (F.abs(c2) / alen <= COLLINEAR_TOLERANCE)
    tb1 = (wx * ax + wy * ay) / alen2
    tb2 = ((F.col("b_x2") - F.col("a_x1")) * ax + (F.col("b_y2") - F.col("a_y1")) * ay) / alen2
    lo = F.greatest(F.lit(0.0), F.least(tb1, tb2))
    hi = F.least(F.lit(1.0), F.greatest(tb1, tb2))
    same = (ax * bx + ay * by) > 0
    denom = ax * by - ay * bx
    t = F.when(denom != 0, (wx * by - wy * bx) / denom)
    u = F.when(denom != 0, (wx * ay - wy * ax) / denom)
    crosses = ~collinear & (denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
    info = j.select(
        "a_group", "a_pid", "a_eid", "b_pid",
        F.when(collinear & (hi > lo), F.struct(lo.alias("lo"), hi.alias("hi"), same.alias("same"), F.col("b_pid").alias("q"))).alias("ov"),
        F.when(crosses, t).alias("t"),
    )
    cuts = F.filter(F.array(F.col("t"), F.col("ov.lo"), F.col("ov.hi")), lambda v: v.isNotNull() & (v > 0) & (v < 1))
    info = info.select("a_group", "a_pid", "a_eid", cuts.alias("cuts"), "ov")
    return info.groupBy(F.col("a_group").alias("group"), F.col("a_pid").alias("pid"), F.col("a_eid").alias("eid")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cuts")))).alias("cuts"),
        F.collect_list("ov").alias("ovs"),
    )


_OV = ArrayType(StructType([
    StructField("lo", DoubleType()), StructField("hi", DoubleType()),
    StructField("same", BooleanType()), StructField("q", LongType()),
]))


def edge_pieces(polys: DataFrame, cell_size: float | None = None) -> tuple[DataFrame, float]:
    """Every edge cut into pieces at crossings and overlap ends.

    Columns: group, pid, x1, y1, x2, y2 (the piece), mx, my (its midpoint) and
    ovs (collinear partners covering the piece: q and whether it runs the same way).
    """
    edges = oriented_edges(polys)
    s = cell_size or grid.choose_cell_size(polys)
    info = _split_info(edges, s)
    e = edges.join(info, ["group", "pid", "eid"], "left")
    ts = F.concat(F.array(F.lit(0.0)), F.coalesce(F.col("cuts"), F.array().cast(ArrayType(DoubleType()))), F.array(F.lit(1.0)))
    e = e.select("*", ts.alias("ts"))
    idx = F.sequence(F.lit(0), F.size("ts") - 2)
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")

    def at(t, c0, d):
        return F.when(t == 0.0, F.col(c0)).when(t == 1.0, F.col(c0[0] + "2")).otherwise(F.col(c0) + t * d)

    pieces = e.select(
        "group", "pid", "x1", "y1", "x2", "y2", "ovs",
        F.explode(F.transform(idx, lambda i: F.struct(F.get(F.col("ts"), i).alias("t0"), F.get(F.col("ts"), i + 1).alias("t1")))).alias("p"),
    )
    t0, t1 = F.col("p.t0"), F.col("p.t1")
    tm = (t0 + t1) / 2
    ovs = F.filter(F.coalesce(F.col("ovs"), F.array().cast(_OV)), lambda o: (o["lo"] < tm) & (o["hi"] > tm))
    out = pieces.select(
        "group", "pid",
        at(t0, "x1", dx).alias("px1"), at(t0, "y1", dy).alias("py1"),
        at(t1, "x1", dx).alias("px2"), at(t1, "y1", dy).alias("py2"),
        (F.col("x1") + tm * dx).alias("mx"), (F.col("y1") + tm * dy).alias("my"),
        ovs.alias("ovs"),
    ).where(t1 > t0)
    out = out.select(
        "group", "pid", F.col("px1").alias("x1"), F.col("py1").alias("y1"), F.col("px2").alias("x2"), F.col("py2").alias("y2"),
        "mx", "my", "ovs",
    )
    return out, s


def _containers(pieces: DataFrame, polys: DataFrame, s: float) -> DataFrame:
    """Adds ``inside``: pids of other polygons of the group strictly holding the piece midpoint.

    A polygon whose edge the piece runs along is never counted as holding it,
    whatever rounding says about the midpoint.
    """
    idx = grid.build_zone_index(
        polys.select(F.col("pid").alias("ord"), F.struct("group", "pid").alias("value"), "geom"), grid.STRICT, cell_size=s
    )
    hit = grid.lookup(pieces, "mx", "my", idx, "__in", how="all")
    shared = F.transform(F.coalesce(F.col("ovs"), F.array().cast(_OV)), lambda o: o["q"])
    inside = F.coalesce(
        F.transform(
            F.filter(
                F.col("__in"),
                lambda v: (v["group"] == F.col("group")) & (v["pid"] != F.col("pid")) & ~F.array_contains(shared, v["pid"]),
            ),
            lambda v: v["pid"],
        ),
        F.array().cast("array<bigint>"),
    )
    return grid.fence(hit.withColumn("inside", inside).drop("__in"))


def union_pieces(polys: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Boundary pieces of the union of each group's polygons: (group, x1, y1, x2, y2)."""
    polys = checkpoint_df(polys)
    pieces, s = edge_pieces(polys, cell_size)
    pieces = checkpoint_df(pieces)
    c = _containers(pieces, polys, s)
    opposite = F.exists("ovs", lambda o: ~o["same"])
    shadowed = F.exists("ovs", lambda o: o["same"] & (o["q"] < F.col("pid")))
    keep = (F.size("inside") == 0) & ~opposite & ~shadowed
    return c.where(keep).select("group", "x1", "y1", "x2", "y2")


def intersection_areas(polys: DataFrame, cell_size: float | None = None) -> DataFrame:
    """(group, pid_a, pid_b, area) for every pair pid_a < pid_b of one group with a common area."""
    polys = checkpoint_df(polys)
    pieces, s = edge_pieces(polys, cell_size)
    pieces = checkpoint_df(pieces)
    c = _containers(pieces, polys, s)
    c = _local(c)
    term = (F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) / 2.0
    inside = c.select("group", "pid", F.explode("inside").alias("q"), term.alias("w"))
    shared = c.select("group", "pid", F.explode("ovs").alias("o"), term.alias("w")).where(
        F.col("o.same") & (F.col("o.q") > F.col("pid"))
    ).select("group", "pid", F.col("o.q").alias("q"), "w")
    contrib = inside.unionByName(shared).select(
        "group",
        F.least("pid", "q").alias("pid_a"), F.greatest("pid", "q").alias("pid_b"), "w",
    )
    return contrib.groupBy("group", "pid_a", "pid_b").agg(F.sum("w").alias("area"))


def _local(pieces: DataFrame, group: str = "group") -> DataFrame:
    """Shift piece coordinates to an origin per group, so Green's sums keep their precision."""
    o = pieces.groupBy(group).agg(F.min(F.least("x1", "x2")).alias("__ox"), F.min(F.least("y1", "y2")).alias("__oy"))
    p = pieces.join(F.broadcast(o), group)
    return p.select(
        *[c for c in pieces.columns if c not in ("x1", "y1", "x2", "y2")],
        (F.col("x1") - F.col("__ox")).alias("x1"), (F.col("y1") - F.col("__oy")).alias("y1"),
        (F.col("x2") - F.col("__ox")).alias("x2"), (F.col("y2") - F.col("__oy")).alias("y2"),
    )


def piece_measures(pieces: DataFrame, group: str = "group") -> DataFrame:
    """(group, area, perimeter) of regions bounded by oriented pieces (Green's theorem)."""
    pieces = _local(pieces, group)
    cross = F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")
    length = F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    return pieces.groupBy(group).agg((F.sum(cross) / 2.0).alias("area"), F.sum(length).alias("perimeter"))
