"""The grown-block areas against a brute-force scanline integration of the exact buffer."""

import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citygrid.operators import overlay
from citygrid.operators.buffer import buffered
from citygrid.operators.outline import outlines
from citygrid.plans import overlays

D = 0.01


def exact_buffer_area(parts, d=D, n=3000):
    edges = []
    for part in parts:
        for ring in part:
            a = np.array(ring, float)
            edges.append(np.hstack([a, np.roll(a, -1, axis=0)]))
    E = np.vstack(edges)
    E = E[(E[:, 0] != E[:, 2]) | (E[:, 1] != E[:, 3])]
    ys = np.concatenate([E[:, 1], E[:, 3]])
    y0, y1 = ys.min() - d, ys.max() + d
    h = (y1 - y0) / n
    total = 0.0
    ax, ay, bx, by = E[:, 0], E[:, 1], E[:, 2], E[:, 3]
    L = np.hypot(bx - ax, by - ay); ux, uy = (bx - ax) / L, (by - ay) / L
    for k in range(n):
        y = y0 + (k + 0.5) * h
        lo = np.full(len(E), np.inf); hi = np.full(len(E), -np.inf)
        for px, py in ((ax, ay), (bx, by)):
            dy = y - py; m = np.abs(dy) <= d; w = np.sqrt(np.maximum(d * d - dy * dy, 0))
            lo = np.where(m, np.minimum(lo, px - w), lo); hi = np.where(m, np.maximum(hi, px + w), hi)
        # strip of the segment: 0 <= (q-a).u <= L and |(q-a).n| <= d, n = (-uy, ux); q = (x, y)
        lo_s = np.full(len(E), -np.inf); hi_s = np.full(len(E), np.inf); ok = np.ones(len(E), bool)
        for coef, const, lb, ub in ((ux, (y - ay) * uy - ax * ux, 0.0, L), (-uy, (y - ay) * ux + ax * uy, -d, d)):
            # coef * x + const in [lb, ub]
            nz = coef != 0
            c1 = np.where(nz, (lb - const) / np.where(nz, coef, 1), -np.inf)
            c2 = np.where(nz, (ub - const) / np.where(nz, coef, 1), np.inf)
            lo_s = np.maximum(lo_s, np.where(nz, np.minimum(c1, c2), -np.inf))
            hi_s = np.minimum(hi_s, np.where(nz, np.maximum(c1, c2), np.inf))
            ok &= np.where(nz, True, (const >= lb) & (const <= ub))
        ok &= lo_s <= hi_s
        lo = np.where(ok, np.minimum(lo, lo_s), lo); hi = np.where(ok, np.maximum(hi, hi_s), hi)
        ivs = [(l, r) for l, r in zip(lo, hi) if l <= r]
        st = (E[:, 1] > y) != (E[:, 3] > y)
        xs = np.sort(ax[st] + (y - ay[st]) * (bx[st] - ax[st]) / (by[st] - ay[st]))
        ivs += [(xs[i], xs[i + 1]) for i in range(0, len(xs) - 1, 2)]
        ivs.sort()
        cur_l, cur_r, length = None, None, 0.0
        for l, r in ivs:
            if cur_r is None or l > cur_r:
                if cur_r is not None: length += cur_r - cur_l
                cur_l, cur_r = l, r
            else:
                cur_r = max(cur_r, r)
        if cur_r is not None: length += cur_r - cur_l
        total += length * h
    return total


def _features(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        f = json.loads(r["feature"].rstrip().rstrip(","))
        g = f["geometry"]
        if g is not None:
            out[r["feature_idx"]] = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
    return out


def test_grown_area_within_two_per_mille_of_exact(spark, small_dir):
    feats = _features(os.path.join(small_dir, "block_features.parquet"))
    multi = [i for i in sorted(feats) if len(feats[i]) > 1][:2]
    detailed = sorted(feats, key=lambda i: -sum(len(r) for p in feats[i] for r in p))[:2]
    pick = sorted(set(multi + detailed))
    got = {r.feature_idx: r.area for r in overlays.buffer_zones(spark, small_dir).where(F.col("feature_idx").isin(pick)).collect()}
    for i in pick:
        exact = exact_buffer_area(feats[i])
        assert got[i] == pytest.approx(exact, rel=0.002)


SHAPES = {
    "square": [[[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]],
    "l-shape": [[[[0, 0], [4, 0], [4, 1], [1, 1], [1, 4], [0, 4], [0, 0]]]],
    "holed": [[[[0, 0], [0, 5], [5, 5], [5, 0], [0, 0]], [[1, 1], [4, 1], [4, 4], [1, 4], [1, 1]]]],
    "two parts": [[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]], [[[2, 0.3], [3, 0.5], [2.4, 2], [2, 0.3]]]],
    "comb": [[[[0, 0], [7, 0], [7, 3], [6, 3], [6, 1], [4, 1], [4.2, 3], [3, 3], [3, 1], [1, 1], [1, 3], [0, 3], [0, 0]]]],
}
GEOM = "array<array<array<struct<x:double,y:double>>>>"


def _table(spark, shapes):
    rows = [(name, [[[(float(x), float(y)) for x, y in ring] for ring in part] for part in parts]) for name, parts in shapes.items()]
    return spark.createDataFrame(rows, f"group string, geom {GEOM}")


def _outline_area(geometry):
    g = json.loads(geometry)
    parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
    total = 0.0
    for part in parts:
        for k, ring in enumerate(part):
            a = np.array(ring) - ring[0]
            assert ring[0] == ring[-1]
            signed = (a[:-1, 0] * a[1:, 1] - a[1:, 0] * a[:-1, 1]).sum() / 2
            assert (signed > 0) == (k == 0)
            total += signed
    return total


@pytest.mark.parametrize("d", [0.05, 0.49, 1.0, 5.0])
def test_buffers_of_concave_holed_and_split_shapes(spark, d):
    random = np.random.default_rng(int(d * 100))
    stars = {}
    for i in range(5):  # made-up wiggly outlines
        angle = np.sort(random.uniform(0, 2 * np.pi, 60))
        r = random.uniform(1, 3, 60)
        stars[f"star {i}"] = [[np.stack([r * np.cos(angle), r * np.sin(angle)], axis=1).tolist()]]
    shapes = SHAPES | stars
    got = {r.group: r for r in buffered(_table(spark, shapes), d).collect()}
    assert set(got) == set(shapes)
    for name, parts in shapes.items():
        assert got[name].area == pytest.approx(exact_buffer_area(parts, d), rel=1e-3), name
        assert _outline_area(got[name].geometry) == pytest.approx(got[name].area, rel=2e-3), name
    if d == 1.0:
        assert got["square"].area == pytest.approx(12 + np.pi, rel=1e-9)
        assert _outline_area(got["square"].geometry) == pytest.approx(12 + 32 * np.sin(np.pi / 32), rel=1e-9)


def test_single_points_and_lines_grow_too(spark):
    got = {r.group: r.area for r in buffered(_table(spark, {"point": [[[[1, 1], [1, 1]]]], "line": [[[[0, 0], [3, 0], [0, 0]]]]}), 0.5).collect()}
    assert got == {"point": pytest.approx(np.pi / 4), "line": pytest.approx(3 + np.pi / 4)}


def test_outlines_of_crossing_polygons_have_the_reported_area(spark):
    random, rows = np.random.default_rng(4), []
    for group in range(12):  # made-up pentagons that cross each other
        for pid in range(2 + group % 4):
            angle = np.sort(random.uniform(0, 2 * np.pi, 5))
            x, y = random.uniform(-74, -73.99), random.uniform(40.7, 40.71)
            rows.append((str(group), 10 * group + pid, [[[(float(x + 0.01 * np.cos(a)), float(y + 0.01 * np.sin(a))) for a in angle]]]))
    pieces = overlay.union_pieces(spark.createDataFrame(rows, f"group string, pid long, geom {GEOM}"))
    areas = {r.group: r.area for r in overlay.piece_measures(pieces).collect()}
    shapes = {r.group: r.geometry for r in outlines(pieces, tile=0.004).collect()}
    assert len(areas) == 12 and set(shapes) == set(areas)
    for group, area in areas.items():
        assert _outline_area(shapes[group]) == pytest.approx(area, rel=1e-6)
