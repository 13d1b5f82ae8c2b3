"""Flows and siting jobs against plain Python computations on small data."""

import math
import os

import pyarrow.parquet as pq
import pytest

from citygrid.plans import flows, hotspots, siting
from test_pipelines import _finite, _layer, _region_of


def _strip(v):
    if v is None:
        return None
    t = v.strip(" ")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    return t.strip(" ")


def _hav(lon1, lat1, lon2, lat2, r=3956.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def _centroid(parts):
    w = mx = my = 0.0
    for part in parts:
        for j, ring in enumerate(part):
            ox, oy = ring[0][0], ring[0][1]
            a = sx = sy = 0.0
            n = len(ring)
            for i in range(n):
                x1, y1 = ring[i][0] - ox, ring[i][1] - oy
                x2, y2 = ring[(i + 1) % n][0] - ox, ring[(i + 1) % n][1] - oy
                c = x1 * y2 - x2 * y1
                a += c
                sx += (x1 + x2) * c
                sy += (y1 + y2) * c
            if a == 0:
                continue
            sign = 1.0 if j == 0 else -1.0
            area = abs(a / 2)
            w += sign * area
            mx += sign * area * (ox + sx / (3 * a))
            my += sign * area * (oy + sy / (3 * a))
    return mx / w, my / w


def _block_points(root):
    pts = {}
    for idx, props, parts, _ in sorted(_layer(os.path.join(root, "block_features.parquet")), key=lambda t: t[0]):
        oid = props.get("OBJECTID")
        if oid is not None and oid not in pts:
            pts[oid] = _centroid(parts)
    return pts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bike_flows_equal_plain_python(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    hoods = _layer(os.path.join(small_dir, "neighborhood_features.parquet"))
    want = {}
    for r in pq.read_table(os.path.join(small_dir, "bike_trips.parquet")).to_pylist():
        v = [_finite(_strip(r[c])) for c in ("start_station_longitude", "start_station_latitude", "end_station_longitude", "end_station_latitude")]
        if any(x is None for x in v):
            continue
        o = _region_of(v[0], v[1], hoods, "neighborhood")
        d = _region_of(v[2], v[3], hoods, "neighborhood")
        if o is None or d is None:
            continue
        want[(d, o)] = want.get((d, o), 0) + 1
    got = {(r.dest, r.origin): r.n for r in flows.bike_flows(spark, small_dir).collect()}
    assert got == want


def _stations(root, keep_test=True):
    out = []
    for r in pq.read_table(os.path.join(root, "bike_stations.parquet")).to_pylist():
        if not keep_test and (r["test_station"] or "").strip().lower() == "true":
            continue
        lon, lat = _finite(r["longitude"]), _finite(r["latitude"])
        if lon is not None and lat is not None:
            out.append((r["station_id"].strip(), lon, lat))
    return out


def test_nearest_station_equals_brute_force(spark, small_dir):
    pts = _block_points(small_dir)
    stations = _stations(small_dir, keep_test=False)
    got = siting.nearest_station_to_candidates(spark, small_dir).collect()
    assert got
    for r in got:
        x, y = pts[r.block_id]
        best = min(((_hav(x, y, lon, lat), sid) for sid, lon, lat in stations))
        assert r.station_id == best[1]
        assert r.miles == pytest.approx(best[0], rel=1e-9, abs=1e-12)


def test_greedy_siting_equals_brute_force(spark, small_dir):
    pts = _block_points(small_dir)
    demand = {}
    for r in hotspots.count_activity(spark, small_dir).collect():
        demand[r.block_id] = demand.get(r.block_id, 0) + r.n
    served = {r.block_id for r in siting.station_blocks(spark, small_dir).collect() if r.block_id is not None}
    sites = sorted(b for b in demand if b not in served)
    cover = {s: {b for b in demand if _hav(*pts[s], *pts[b]) <= 0.25} for s in sites}
    covered, chosen, total = set(), [], 0
    for step in range(1, 11):
        gains = [(sum(demand[b] for b in cover[s] - covered), s) for s in sites if s not in {c[1] for c in chosen}]
        if not gains:
            break
        gain, site = max(gains, key=lambda t: (t[0], -t[1]))
        if gain <= 0:
            break
        total += gain
        chosen.append((step, site, gain, total))
        covered |= cover[site]
    got = [tuple(r) for r in siting.greedy_station_siting(spark, small_dir).orderBy("step").collect()]
    assert got == chosen
