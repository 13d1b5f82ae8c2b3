import random

import pytest
from pyspark.sql import functions as F

from citygrid.operators import grid

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE_WITH_HOLE = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]]
LEFT = [[ring((20, 0), (22, 0), (22, 2), (20, 2), (20, 0))]]
RIGHT = [[ring((22, 0), (24, 0), (24, 2), (22, 2), (22, 0))]]
TWO_PARTS = [[ring((30, 0), (31, 0), (31, 1), (30, 1), (30, 0))], [ring((35, 0), (36, 0), (36, 1), (35, 1), (35, 0))]]
OVER_A = [[ring((40, 0), (42, 0), (42, 2), (40, 2), (40, 0))]]
OVER_B = [[ring((41, 1), (43, 1), (43, 3), (41, 3), (41, 1))]]
L_SHAPE = [[ring((50, 0), (54, 0), (54, 2), (52, 2), (52, 4), (50, 4), (50, 0))]]
ZONES = [(1, SQUARE_WITH_HOLE), (2, LEFT), (3, RIGHT), (4, TWO_PARTS), (5, OVER_A), (6, OVER_B), (7, L_SHAPE)]


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(k, k, g) for k, g in ZONES], f"ord bigint, value bigint, geom {GEOM}")


def brute(points, rule):
    """Plain ray casting over every zone, for comparison."""
    def crosses(px, py, a, b):
        if (a["y"] > py) == (b["y"] > py):
            return False
        d = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        return d > 0 if b["y"] > a["y"] else d < 0

    def on(px, py, a, b):
        d = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        return d == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"])

    out = []
    for px, py in points:
        found = []
        for k, g in ZONES:
            for part in g:
                rings = part if rule == grid.STRICT else part[:1]
                par, edge = [], False
                for r in rings:
                    n = len(r)
                    c = sum(crosses(px, py, r[i], r[(i + 1) % n]) for i in range(n)) % 2
                    edge = edge or any(on(px, py, r[i], r[(i + 1) % n]) for i in range(n))
                    par.append(c)
                inside = par[0] == 1 and not any(par[1:])
                if rule == grid.STRICT:
                    inside = inside and not edge
                if inside:
                    found.append(k)
                    break
        out.append(sorted(set(found)))
    return out


def run(spark, zones, points, rule, cell):
    idx = grid.build_zone_index(zones, rule, cell_size=cell, checkpoint=False)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "i int, x double, y double")
    first = grid.lookup(df, "x", "y", idx, "z")
    both = grid.lookup(first, "x", "y", idx, "zs", how="all").orderBy("i").collect()
    return [r.z for r in both], [sorted(r.zs or []) for r in both]


def test_hand_cases(spark, zones):
    pts = [(5, 5), (2, 2), (22, 1), (35.5, 0.5), (41.5, 1.5), (53, 3), (51, 3), (100, 100)]
    first_ext, _ = run(spark, zones, pts, grid.EXTERIOR, 1.0)
    first_strict, all_strict = run(spark, zones, pts, grid.STRICT, 1.0)
    # A hole counts as inside for blocks, outside for regions.
    assert first_ext[0] == 1 and first_strict[0] is None
    assert first_ext[1] == 1 and first_strict[1] == 1
    # A point on a shared edge: one side for blocks, none for regions.
    assert first_ext[2] in (2, 3) and first_strict[2] is None
    # The second part of a multipolygon.
    assert first_strict[3] == 4
    # Overlap: lowest id first; the all-matches lookup gives both.
    assert first_ext[4] == 5 and all_strict[4] == [5, 6]
    # The notch of the L-shape is outside.
    assert first_ext[5] is None and first_ext[6] == 7
    assert first_ext[7] is None


@pytest.mark.parametrize("cell", [0.25, 1.0, 4.0, 64.0])
def test_grid_equals_brute_force_at_any_cell_size(spark, zones, cell):
    rnd = random.Random(int(cell * 100))
    pts = [(rnd.uniform(-2, 58), rnd.uniform(-2, 12)) for _ in range(300)]
    pts += [(rnd.randint(0, 56), rnd.randint(0, 10)) for _ in range(100)]
    for rule in (grid.EXTERIOR, grid.STRICT):
        _, all_hits = run(spark, zones, pts, rule, cell)
        assert all_hits == brute(pts, rule)


def test_null_points_find_nothing(spark, zones):
    idx = grid.build_zone_index(zones, grid.EXTERIOR, cell_size=1.0, checkpoint=False)
    df = spark.createDataFrame([(None, 5.0), (5.0, None)], "x double, y double")
    assert [r.z for r in grid.lookup(df, "x", "y", idx, "z").collect()] == [None, None]


def test_lookup_runs_the_polygon_test_once(spark, zones):
    idx = grid.build_zone_index(zones, grid.EXTERIOR, cell_size=1.0, checkpoint=False)
    df = spark.createDataFrame([(5.0, 5.0)], "x double, y double")
    q = grid.fence(grid.lookup(df, "x", "y", idx, "z")).where(F.col("z").isNotNull())
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert plan.count("aggregate(") == 1
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_shuffle_join_when_the_cell_table_is_too_large_to_broadcast(spark, zones):
    pts = [(5, 5), (2, 2), (22, 1), (35.5, 0.5), (41.5, 1.5), (53, 3), (51, 3), (100, 100)]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "i int, x double, y double")
    small = grid.build_zone_index(zones, grid.EXTERIOR, cell_size=1.0, checkpoint=False)
    large = grid.build_zone_index(zones, grid.EXTERIOR, cell_size=1.0, checkpoint=False, max_broadcast_bytes=0)
    assert small.broadcast and not large.broadcast
    a = [r.z for r in grid.lookup(df, "x", "y", small, "z").orderBy("i").collect()]
    b = [r.z for r in grid.lookup(df, "x", "y", large, "z").orderBy("i").collect()]
    assert a == b
