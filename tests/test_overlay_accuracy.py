"""Dissolved areas and overlap areas against brute-force scanline integration."""

import json
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from citygrid.plans import overlays


def _features(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        f = json.loads(r["feature"].rstrip().rstrip(","))
        g = f["geometry"]
        if g is not None:
            parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
            out[r["feature_idx"]] = (f["properties"], parts)
    return out


def _edges(rings):
    e = []
    for ring in rings:
        a = np.array(ring, float)[:, :2]
        e.append(np.hstack([a, np.roll(a, -1, axis=0)]))
    return np.vstack(e)


def _line_intervals(E, y):
    """Even-odd intervals of a set of rings on the horizontal line y."""
    st = (E[:, 1] > y) != (E[:, 3] > y)
    s = E[st]
    xs = np.sort(s[:, 0] + (y - s[:, 1]) * (s[:, 2] - s[:, 0]) / (s[:, 3] - s[:, 1]))
    return [(xs[i], xs[i + 1]) for i in range(0, len(xs) - 1, 2)]


def _merged_length(ivs):
    ivs = sorted(ivs)
    total, cur_l, cur_r = 0.0, None, None
    for lo, hi in ivs:
        if cur_r is None or lo > cur_r:
            if cur_r is not None:
                total += cur_r - cur_l
            cur_l, cur_r = lo, hi
        else:
            cur_r = max(cur_r, hi)
    return total + (cur_r - cur_l if cur_r is not None else 0.0)


def _hull(points):
    pts = sorted(set(map(tuple, points)))

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lo, up = [], []
    for p in pts:
        while len(lo) >= 2 and cross(lo[-2], lo[-1], p) <= 0:
            lo.pop()
        lo.append(p)
    for p in reversed(pts):
        while len(up) >= 2 and cross(up[-2], up[-1], p) <= 0:
            up.pop()
        up.append(p)
    return lo[:-1] + up[:-1]


def test_dissolved_area_equals_scanline_union(spark, small_dir):
    feats = _features(os.path.join(small_dir, "block_features.parquet"))
    groups = {}
    for props, parts in feats.values():
        pts = [p[:2] for part in parts for ring in part for p in ring]
        h = _hull(pts)
        if len(h) >= 3:
            groups.setdefault(props.get("COUNTYFP"), []).append(h)
    got = {r.countyfp: r.area for r in overlays.dissolve_zones(spark, small_dir).collect()}
    for county, hulls in groups.items():
        E = [_edges([h]) for h in hulls]
        ys = np.concatenate([e[:, 1] for e in E])
        y0, y1 = ys.min(), ys.max()
        n = 3000
        step = (y1 - y0) / n
        allE = np.vstack(E)
        ids = np.concatenate([np.full(len(e), i) for i, e in enumerate(E)])
        area = 0.0
        for k in range(n):
            y = y0 + (k + 0.5) * step
            st = (allE[:, 1] > y) != (allE[:, 3] > y)
            s, sid = allE[st], ids[st]
            xs = s[:, 0] + (y - s[:, 1]) * (s[:, 2] - s[:, 0]) / (s[:, 3] - s[:, 1])
            lo = np.full(len(E), np.inf)
            hi = np.full(len(E), -np.inf)
            np.minimum.at(lo, sid, xs)
            np.maximum.at(hi, sid, xs)
            m = lo < hi
            area += _merged_length(list(zip(lo[m], hi[m]))) * step
        assert got[county] == pytest.approx(area, rel=2e-3)
        assert got[county] <= sum(abs(0.5 * (np.dot(e[:, 0], e[:, 3]) - np.dot(e[:, 2], e[:, 1]))) for e in E) + 1e-12


def test_overlap_areas_equal_scanline_intersections(spark, small_dir):
    feats = _features(os.path.join(small_dir, "block_features.parquet"))
    rows = overlays.overlapping_blocks(spark, small_dir).collect()
    assert rows
    for r in rows:
        ea = _edges([ring for part in feats[r.feature_idx_a][1] for ring in part])
        eb = _edges([ring for part in feats[r.feature_idx_b][1] for ring in part])
        y0 = max(ea[:, 1].min(), eb[:, 1].min())
        y1 = min(ea[:, 1].max(), eb[:, 1].max())
        n = 4000
        step = (y1 - y0) / n
        area = 0.0
        for k in range(n):
            y = y0 + (k + 0.5) * step
            a, b = _line_intervals(ea, y), _line_intervals(eb, y)
            area += sum(max(0.0, min(ah, bh) - max(al, bl)) for al, ah in a for bl, bh in b) * step
        assert r.overlap_area == pytest.approx(area, rel=5e-3)
