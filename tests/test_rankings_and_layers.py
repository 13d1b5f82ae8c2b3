"""Rankings of trips and measures of whole layers against plain Python on small data."""

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from test_pipelines import _block_of, _finite, _layer, _region_of
from test_siting_bruteforce import _hav

from citygrid.plans import flows, hotspots, layers

BOROUGHS = ["Manhattan", "Queens", "Bronx", "Brooklyn", "Staten Island"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def city(request, data_root):
    """The folder, and every trip as (distance, pickup, dropoff), a place being (x, y, block, borough, neighborhood)."""
    root = os.path.join(data_root, request.param)
    blocks, boroughs, areas = (_layer(os.path.join(root, f"{n}_features.parquet")) for n in ("block", "borough", "neighborhood"))
    known = {}

    def place(x, y):
        if (x, y) not in known:
            known[x, y] = (x, y, _block_of(x, y, blocks), _region_of(x, y, boroughs, "boroname"), _region_of(x, y, areas, "neighborhood"))
        return known[x, y]

    trips = []
    for r in pq.read_table(os.path.join(root, "taxi_trips.parquet")).to_pylist():
        spot = [_finite(r[c]) for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")]
        if None not in spot:
            trips.append((_finite(r["trip_distance"]), place(*spot[:2]), place(*spot[2:])))
    return root, trips


def ranked(counts, k):
    """Rows (group ..., rank, key, n): the k highest counts of each group, ties to the lower key."""
    groups = defaultdict(list)
    for (*group, key), n in counts.items():
        groups[tuple(group)].append((-n, key))
    return {(*g, i + 1, key, -n) for g, own in groups.items() for i, (n, key) in enumerate(sorted(own)[:k])}


def test_flows_and_top_origins(spark, city):
    root, trips = city
    want = Counter((b[4], a[4]) for _, a, b in trips if a[4] and b[4] and _hav(*a[:2], *b[:2]) < 2)
    assert {(r.dest, r.origin): r.n for r in flows.count_flows(spark, root).collect()} == want
    assert set(map(tuple, flows.top_origins(spark, root).collect())) == ranked(want, 5)


def test_hotspots_by_role(spark, city):
    root, trips = city
    kept = [(a, b) for d, a, b in trips if d is not None and d <= 2 and None not in (a[2], a[3], b[2], b[3])]
    want = Counter((role, e[3], e[2]) for ends in kept for role, e in zip(("pickup", "dropoff"), ends))
    assert set(map(tuple, hotspots.hotspots_by_role(spark, root).collect())) == ranked(want, 10)


def test_borough_map_judges_each_end_alone(spark, city):
    root, trips = city
    kept = [(role, e) for d, a, b in trips if d is not None and d <= 2 for role, e in (("pickup", a), ("dropoff", b))]
    want = ranked(Counter((role, e[3], e[2]) for role, e in kept if e[2] is not None and e[3] in BOROUGHS), 10)
    got = hotspots.borough_hotspot_map(spark, root).collect()
    assert {(r.role, r.borough, r.rank, r.block_id, r.n) for r in got} == want
    for role in ("pickup", "dropoff"):
        own = sorted((r for r in got if r.role == role), key=lambda r: r.feature_id)
        assert [r.feature_id for r in own] == list(range(len(own)))
        assert [(r.borough_order, r.rank) for r in own] == sorted((BOROUGHS.index(r.borough) + 1, r.rank) for r in own)
        assert all(json.loads(r.feature)["id"] == r.feature_id and json.loads(r.feature)["properties"]["OBJECTID"] == r.block_id for r in own)


def signed(ring):
    a = np.array(ring)[:, :2] - ring[0][:2]
    b = np.roll(a, -1, axis=0)
    return (a[:, 0] * b[:, 1] - b[:, 0] * a[:, 1]).sum() / 2


def hull(points):
    points = sorted(set(map(tuple, points)))
    turn = lambda o, a, b: (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    sides = []
    for way in (points, points[::-1]):
        side = []
        for p in way:
            while len(side) > 1 and turn(side[-2], side[-1], p) <= 0:
                side.pop()
            side.append(p)
        sides += side[:-1]
    return sides


def test_layer_profile_bounds_and_group_hulls(spark, small_dir):
    profile = {r.layer: r for r in layers.layer_profile(spark, small_dir).collect()}
    bounds = {(r.layer, r.feature_idx): tuple(r)[2:] for r in layers.zone_bounds(spark, small_dir).collect()}
    third = {r.layer: r for r in layers.zone_at(spark, small_dir).collect()}
    for layer, name in (("blocks", "block"), ("boroughs", "borough"), ("neighborhoods", "neighborhood")):
        zones = _layer(os.path.join(small_dir, f"{name}_features.parquet"))
        points = [p[:2] for _, _, parts, _ in zones for part in parts for ring in part for p in ring]
        area = sum(abs(signed(part[0])) - sum(abs(signed(h)) for h in part[1:]) for _, _, parts, _ in zones for part in parts)
        assert (profile[layer].n_features, profile[layer].total_area) == (len(zones), pytest.approx(area, rel=1e-9))
        assert profile[layer].hull_area == pytest.approx(signed(hull(points)), rel=1e-9)
        assert {i: (x0, y0, x1, y1) for i, _, _, (x0, x1, y0, y1) in zones} == {i: b for (l, i), b in bounds.items() if l == layer}
        assert third[layer].n_vertices == next(sum(len(r) for p in parts for r in p) for i, _, parts, _ in zones if i == 2)
    counties = defaultdict(list)
    for _, props, parts, _ in _layer(os.path.join(small_dir, "block_features.parquet")):
        counties[props.get("COUNTYFP")] += [p[:2] for part in parts for ring in part for p in ring]
    got = {r.countyfp: r.hull_area for r in layers.group_hull(spark, small_dir).collect()}
    assert got == {c: pytest.approx(signed(hull(p)), rel=1e-9) for c, p in counties.items()}
