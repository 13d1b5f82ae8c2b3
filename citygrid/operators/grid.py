"""Point-in-polygon join on a regular grid.

Spark has no spatial join, and a bare containment condition would plan as a
nested loop over trips and zones. Instead the zone layer (small, fixed in size)
is turned into a table keyed by grid cell, and points find their zones with an
equi-join on the cell of the point:

1. Every ring is cut into edges, and every edge into the row bands of the grid
   it crosses. The cells each band piece touches are the *border cells* of the
   zone part.
2. Cells of a part's bounding box that no edge touches lie wholly inside or
   wholly outside the part. Their status is settled once, at build time, by a
   ray test from the cell centre; inside cells become direct hits with no edges.
3. A border cell keeps only the edges of its row band that reach its western
   boundary or beyond: a ray cast eastwards from any point of the cell can cross
   no other edge.
4. Points join the cell table on (cx, cy); the candidate array of the cell is
   filtered with a ray-crossing parity test written as higher-order functions.

Each point falls in one cell, so nothing is duplicated and trips need no key.
The cell table is broadcast when its measured size is under a limit, and joined
by shuffle on the cell key otherwise.

Two containment rules are offered:

* ``EXTERIOR``: the point is inside the exterior ring of some part; holes count
  as inside, and an edge is half-open (a point on a shared edge goes to one side).
* ``STRICT``: the point is in the interior of some part: inside its exterior,
  outside all its holes and on no boundary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTERIOR = "exterior"
STRICT = "strict"

# Broadcast the cell table below this many estimated bytes; above, shuffle-join.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_EDGE_BYTES = 48
_CANDIDATE_BYTES = 64
# Column names of the cell table.
CX, CY, CANDS = "__grid_cx", "__grid_cy", "__grid_cands"


@dataclass
class ZoneIndex:
    """Cell table of a zone layer: (CX, CY, CANDS)."""

    cells: DataFrame
    cell_size: float
    rule: str
    broadcast: bool
    n_cells: int
    n_edges: int


def _pow2_at_most(v: float) -> float:
    """Largest power of two not above v, so x / size is exact in floating point."""
    return 2.0 ** math.floor(math.log2(v))


def choose_cell_size(zones: DataFrame, geom_col: str = "geom") -> float:
    """Cell side from the layer itself: half the median feature extent, and at most
    1/128 of the layer extent, so both small and large zones get few edges per cell."""
    v = F.flatten(F.flatten(F.col(geom_col)))
    xs, ys = F.transform(v, lambda p: p["x"]), F.transform(v, lambda p: p["y"])
    b = zones.where(F.size(v) > 0).select(
        F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
        F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"),
    )
    r = b.agg(
        F.percentile_approx(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")), 0.5).alias("med"),
        F.min("x0").alias("x0"), F.max("x1").alias("x1"),
        F.min("y0").alias("y0"), F.max("y1").alias("y1"),
    ).first()
    if r is None or r["med"] is None:
        return 1.0
    extent = max(r["x1"] - r["x0"], r["y1"] - r["y0"])
    target = min(r["med"] / 2.0, extent / 128.0) if extent > 0 else 1.0
    return _pow2_at_most(target if target > 0 else 1.0)


def zone_edges(zones: DataFrame, include_holes: bool, geom_col: str = "geom") -> DataFrame:
    """(ord, part, hole, x1, y1, x2, y2): one row per non-degenerate ring edge."""
    parts = zones.select("ord", F.posexplode(geom_col).alias("part", "rings"))
    rings = parts.select("ord", "part", F.posexplode("rings").alias("ring", "pts"))
    if not include_holes:
        rings = rings.where(F.col("ring") == 0)
    rings = rings.where(F.size("pts") > 1)
    n = F.size("pts")
    pairs = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.get(F.col("pts"), i).alias("a"), F.get(F.col("pts"), (i + 1) % n).alias("b")),
    )
    e = rings.select("ord", "part", (F.col("ring") > 0).alias("hole"), F.explode(pairs).alias("e"))
    e = e.select(
        "ord", "part", "hole",
        F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"),
    )
    return e.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def _band_edges(edges: DataFrame, s: float) -> DataFrame:
    """Each edge once per row band it crosses, with the cell range it covers there."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    cy0 = F.floor(F.least(y1, y2) / s)
    cy1 = F.floor(F.greatest(y1, y2) / s)
    b = edges.withColumn("cy", F.explode(F.sequence(cy0, cy1)))
    lo = F.col("cy") * s
    hi = lo + s
    dy = y2 - y1
    ta = F.when(dy != 0, (lo - y1) / dy)
    tb = F.when(dy != 0, (hi - y1) / dy)
    t_lo = F.greatest(F.lit(0.0), F.least(ta, tb))
    t_hi = F.least(F.lit(1.0), F.greatest(ta, tb))
    xa = x1 + t_lo * (x2 - x1)
    xb = x1 + t_hi * (x2 - x1)
    eps = s * 1e-6
    xmin = F.least(x1, x2)
    xmax = F.greatest(x1, x2)
    seg_lo = F.when(dy == 0, xmin).otherwise(F.greatest(xmin, F.least(xa, xb) - eps))
    seg_hi = F.when(dy == 0, xmax).otherwise(F.least(xmax, F.greatest(xa, xb) + eps))
    return b.select(
        "ord", "part", "hole", "cy", "x1", "y1", "x2", "y2",
        xmax.alias("xmax"),
        F.floor(seg_lo / s).alias("cx0"),
        F.floor(seg_hi / s).alias("cx1"),
    )


def _crosses(e, px, py) -> Column:
    """A ray from (px, py) towards +x crosses edge e (half-open in y, strict in x)."""
    straddle = (e["y1"] > py) != (e["y2"] > py)
    d = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return straddle & F.when(e["y2"] > e["y1"], d > 0).otherwise(d < 0)


def _on_segment(e, px, py) -> Column:
    d = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return (
        (d == 0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def build_zone_index(
    zones: DataFrame,
    rule: str,
    cell_size: float | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    checkpoint: bool = True,
) -> ZoneIndex:
    """Cell table for ``zones`` with columns (ord, value, geom).

    ``ord`` orders candidates: the first containing zone by ``ord`` is the match
    of a first-match lookup. ``value`` is what a lookup returns. Rows with a NULL
    geometry are ignored.
    """
    zones = zones.where(F.col("geom").isNotNull()).select("ord", "value", "geom")
    s = cell_size or choose_cell_size(zones)
    edges = zone_edges(zones, include_holes=(rule == STRICT))
    band = _band_edges(edges, s)

    border = band.select(
        "ord", "part", "cy", F.explode(F.sequence("cx0", "cx1")).alias("cx")
    ).distinct()

    ext = edges.where(~F.col("hole")).groupBy("ord", "part").agg(
        F.floor(F.min(F.least("x1", "x2")) / s).alias("bx0"),
        F.floor(F.max(F.greatest("x1", "x2")) / s).alias("bx1"),
        F.floor(F.min(F.least("y1", "y2")) / s).alias("by0"),
        F.floor(F.max(F.greatest("y1", "y2")) / s).alias("by1"),
    )
    box = ext.select(
        "ord", "part",
        F.explode(F.sequence("bx0", "bx1")).alias("cx"),
        F.sequence("by0", "by1").alias("cys"),
    ).select("ord", "part", "cx", F.explode("cys").alias("cy"))
    inner = box.join(border, ["ord", "part", "cx", "cy"], "left_anti")

    # Settle inner cells with one ray from the centre, against the band's edges.
    px = (F.col("cx") + 0.5) * s
    py = (F.col("cy") + 0.5) * s
    e = F.struct("x1", "y1", "x2", "y2")
    hits = inner.join(band.select("ord", "part", "cy", "hole", "x1", "y1", "x2", "y2"), ["ord", "part", "cy"])
    hits = hits.where(_crosses(e, px, py))
    status = hits.groupBy("ord", "part", "cx", "cy").agg(
        (F.sum(F.when(~F.col("hole"), 1).otherwise(0)) % 2 == 1).alias("ext_in"),
        (F.sum(F.when(F.col("hole"), 1).otherwise(0)) % 2 == 1).alias("hole_in"),
    )
    full = status.where(F.col("ext_in") & ~F.col("hole_in")).select(
        "ord", "part", "cx", "cy",
        F.lit(True).alias("full"),
        F.array_repeat(F.lit(None).cast("struct<x1:double,y1:double,x2:double,y2:double,hole:boolean>"), 0).alias("edges"),
    )

    # Border cells keep the band's edges that reach the cell's western side.
    bc = border.join(band.select("ord", "part", "cy", "xmax", "x1", "y1", "x2", "y2", "hole"), ["ord", "part", "cy"])
    bc = bc.where(F.col("xmax") >= F.col("cx") * s - s * 1e-6)
    part_cells = bc.groupBy("ord", "part", "cx", "cy").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2", "hole")).alias("edges")
    ).select("ord", "part", "cx", "cy", F.lit(False).alias("full"), "edges")

    entries = full.unionByName(part_cells).join(zones.select("ord", "value"), "ord")
    cells = entries.groupBy(F.col("cx").alias(CX), F.col("cy").alias(CY)).agg(
        F.array_sort(F.collect_list(F.struct("ord", "part", "value", "full", "edges"))).alias(CANDS)
    )
    if checkpoint:
        from citygrid.session import checkpoint_df

        # Written once to the shared checkpoint folder, then kept in memory:
        # every lookup of the session broadcasts it from there.
        cells = checkpoint_df(cells).persist()
    stats = cells.agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.sum(F.size(CANDS)), F.lit(0)).alias("n_cands"),
        F.coalesce(F.sum(F.aggregate(CANDS, F.lit(0), lambda a, c: a + F.size(c["edges"]))), F.lit(0)).alias("n_edges"),
    ).first()
    est = stats["n_cands"] * _CANDIDATE_BYTES + stats["n_edges"] * _EDGE_BYTES
    return ZoneIndex(cells, s, rule, est <= max_broadcast_bytes, stats["n_cells"], stats["n_edges"])


def _matches(c, px, py, rule: str) -> Column:
    if rule == EXTERIOR:
        odd = F.aggregate(
            c["edges"], F.lit(0), lambda acc, e: acc.bitwiseXOR(F.when(_crosses(e, px, py), 1).otherwise(0))
        )
        return c["full"] | (odd == 1)
    flags = F.aggregate(
        c["edges"],
        F.lit(0),
        lambda acc, e: acc.bitwiseXOR(
            F.when(_crosses(e, px, py), F.when(e["hole"], 2).otherwise(1)).otherwise(0)
        ).bitwiseOR(F.when(_on_segment(e, px, py), 4).otherwise(0)),
    )
    return c["full"] | (flags == 1)


def lookup(
    points: DataFrame,
    x: str,
    y: str,
    index: ZoneIndex,
    out: str,
    how: str = "first",
) -> DataFrame:
    """Add column ``out``: the value of the zone holding (x, y).

    ``how='first'`` gives the lowest-``ord`` match or NULL; ``how='all'`` gives
    an array of every matching value (empty or NULL when none).
    """
    s = index.cell_size
    cells = F.broadcast(index.cells) if index.broadcast else index.cells
    # The cell table keeps its own column names in every lookup, so several
    # lookups in one plan share a single broadcast of it.
    p = points.withColumn(CX, F.floor(F.col(x) / s)).withColumn(CY, F.floor(F.col(y) / s))
    j = p.join(cells, [CX, CY], "left")
    px, py = F.col(x), F.col(y)
    hit = F.filter(F.col(CANDS), lambda c: _matches(c, px, py, index.rule))
    if how == "first":
        val = F.get(hit, 0)["value"]
    else:
        val = F.array_distinct(F.transform(hit, lambda c: c["value"]))
    return j.withColumn(out, val).drop(CX, CY, CANDS)


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from pushing later filters below this point.

    A filter on a lookup result would otherwise be pushed under the projection
    that computes it, and the polygon test would run twice. Passing the rows
    through a generator keeps one evaluation.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
