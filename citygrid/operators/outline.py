"""Join boundary pieces into closed rings and write regions as GeoJSON.

Pieces come with the region on their left, each ending where another begins, up to rounding. They
are chained in two steps, so that no task holds a region's whole boundary: first within tiles, then
the chains' end points of a region, which are only as many as its boundary crosses tile borders.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygrid.functions.polygon import ring_stats
from citygrid.operators.grid import _crosses
from citygrid.session import checkpoint_df

# The chaining runs in Python workers; ship this module's code with it so that
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About how many pieces a task chains at once.
TASK_PIECES = 20_000


def following(pieces: pd.DataFrame, keys: list[str], tolerance: float) -> np.ndarray:
    """For each piece, the one with its ``keys`` that begins nearest to its end within ``tolerance``, each once; -1 where none does."""
    group = pieces.groupby(keys, sort=False).ngroup().to_numpy()
    begin, end = pieces[["x1", "y1"]].to_numpy(), pieces[["x2", "y2"]].to_numpy()
    side = 4 * tolerance
    cells = list(zip(group.tolist(), *np.floor(begin / side).astype(np.int64).T.tolist()))
    starts: dict[tuple[int, int, int], list[int]] = {}
    for i, cell in enumerate(cells):
        starts.setdefault(cell, []).append(i)
    around = [np.floor((end + s * tolerance) / side).astype(np.int64).tolist() for s in (-1, 1)]
    begin, after = begin.tolist(), np.full(len(pieces), -1)
    for i, (g, (x, y), low, high) in enumerate(zip(group.tolist(), end.tolist(), *around)):
        near = [j for a in {low[0], high[0]} for b in {low[1], high[1]} for j in starts.get((g, a, b), [])]
        gaps = [(abs(begin[j][0] - x) + abs(begin[j][1] - y), j) for j in near]
        if gaps and min(gaps)[0] <= 2 * tolerance:
            after[i] = min(gaps)[1]
            starts[cells[after[i]]].remove(after[i])
    return after


def chained(pieces: pd.DataFrame, keys: list[str], tolerance: float) -> pd.DataFrame:
    """``chain`` and ``nth`` of each piece, and whether its chain is ``closed``."""
    after = following(pieces, keys, tolerance).tolist()
    chain, nth = np.full(len(pieces), -1), np.zeros(len(pieces), int)
    closed = np.zeros(len(pieces), bool)
    followed = set(after)
    for first in [i for i in range(len(pieces)) if i not in followed] + list(range(len(pieces))):
        at, members = first, []
        while at >= 0 and chain[at] < 0:
            chain[at], nth[at] = first, len(members)
            members.append(at)
            at = after[at]
        if members:
            closed[members] = at == first
    return pieces.assign(chain=chain, nth=nth, closed=closed)


def outlines(pieces: DataFrame, tile: float, tolerance: float = 1e-10) -> DataFrame:
    """(group, geometry): a GeoJSON Polygon or MultiPolygon for each ``group`` of pieces.

    A piece has ``x1``, ``y1``, ``x2``, ``y2`` and may have ``points``, its vertices from the first up to,
    but not including, its end. ``tile`` is the side of the squares that are chained by themselves. A chain
    that finds no continuation is closed with a straight line.
    """
    if "points" not in pieces.columns:
        pieces = pieces.withColumn("points", F.array(F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))))
    ends = ["x1", "y1", "x2", "y2"]
    rows = pieces.select("group", F.floor(F.col("x1") / tile).alias("tx"), F.floor(F.col("y1") / tile).alias("ty"), *ends, "points")
    rows = checkpoint_df(rows.withColumn("id", F.monotonically_increasing_id()))

    def link(keys: list[str], df: DataFrame) -> DataFrame:
        """Chain the pieces that share ``keys``; a task takes several such groups at a time."""

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            found = chained(pdf.sort_values("id", ignore_index=True), keys, tolerance)
            return found.assign(chain=found["id"].to_numpy()[found["chain"]])[["id", "chain", "nth", "closed"]]

        batch = F.pmod(F.xxhash64(*keys), F.lit(df.count() // TASK_PIECES + 1))
        return df.select(*keys, "id", *ends, batch.alias("batch")).groupBy("batch").applyInPandas(run, "id long, chain long, nth long, closed boolean")

    def joined(df: DataFrame, links: DataFrame) -> DataFrame:
        """Chains as pieces of their own, with the points of their members in order."""
        member = F.struct("nth", "points", *ends)
        chains = df.join(links.select("id", "chain", "nth", "closed"), "id").groupBy("group", "chain", "closed").agg(F.array_sort(F.collect_list(member)).alias("m"))
        first, last = F.get("m", F.lit(0)), F.element_at("m", -1)
        return chains.select(
            "group", "closed", F.col("chain").alias("id"), F.flatten(F.col("m.points")).alias("points"),
            first["x1"].alias("x1"), first["y1"].alias("y1"), last["x2"].alias("x2"), last["y2"].alias("y2"),
        )

    chains = checkpoint_df(joined(rows, link(["group", "tx", "ty"], rows)))
    open_ends = chains.where(~F.col("closed")).drop("closed")
    rings = chains.where("closed").unionByName(joined(open_ends, link(["group"], open_ends)))
    return regions(rings.select("group", "id", "points"))


def regions(rings: DataFrame) -> DataFrame:
    """Put clockwise rings as holes into the smallest ring around them."""
    rings = checkpoint_df(rings.where(F.size("points") > 2).withColumn("area", ring_stats(F.col("points"))["a"]))
    outer = rings.where("area > 0")
    a, b = F.get("points", F.lit(0)), F.get("points", F.lit(1))
    holes = rings.where("area < 0").select(
        "group", F.col("id").alias("hole"), F.col("points").alias("inner"), F.col("area").alias("hole_area"),
        ((a["x"] + b["x"]) / 2).alias("px"), ((a["y"] + b["y"]) / 2).alias("py"),
    )
    n = F.size("points")

    def odd(acc, i):
        p, q = F.get(F.col("points"), i), F.get(F.col("points"), (i + 1) % n)
        edge = {"x1": p["x"], "y1": p["y"], "x2": q["x"], "y2": q["y"]}
        return acc != _crosses(edge, F.col("px"), F.col("py"))

    around = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(False), odd)
    placed = holes.join(outer.where("area > 0"), "group").where((F.col("area") >= -F.col("hole_area")) & around)
    placed = placed.withColumn("best", F.row_number().over(Window.partitionBy("group", "hole").orderBy("area", "id"))).where("best = 1")

    def closed(ring):
        return F.transform(F.concat(ring, F.slice(ring, 1, 1)), lambda p: F.array(p["x"], p["y"]))

    inner = placed.groupBy("group", "id").agg(F.collect_list(closed(F.col("inner"))).alias("holes"))
    shapes = outer.join(inner, ["group", "id"], "left").select(
        "group", F.concat(F.array(closed(F.col("points"))), F.coalesce("holes", F.array().cast("array<array<array<double>>>"))).alias("rings")
    )
    all_shapes = shapes.groupBy("group").agg(F.collect_list("rings").alias("shapes"))
    one = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.get("shapes", F.lit(0)).alias("coordinates")))
    many = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.col("shapes").alias("coordinates")))
    return all_shapes.select("group", F.when(F.size("shapes") == 1, one).otherwise(many).alias("geometry"))
