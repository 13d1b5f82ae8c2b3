"""End-to-end checks of the trip jobs against a plain Python computation on small data."""

import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from citygrid.plans import hotspots
from citygrid.plans.catalog import CityData


def _finite(v):
    import re

    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    f = float(t)
    return f if abs(f) != float("inf") else None


def _layer(path):
    out = []
    for r in pq.read_table(path).to_pylist():
        f = json.loads(r["feature"].rstrip().rstrip(","))
        g = f["geometry"]
        if g is None:
            continue
        parts = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        xs = [p[0] for part in parts for ring in part for p in ring]
        ys = [p[1] for part in parts for ring in part for p in ring]
        out.append((r["feature_idx"], f["properties"], parts, (min(xs), max(xs), min(ys), max(ys))))
    return out


def _crossings(px, py, ring):
    c, n = 0, len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i][:2], ring[(i + 1) % n][:2]
        if (y1 > py) != (y2 > py):
            d = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if (d > 0) if y2 > y1 else (d < 0):
                c += 1
    return c


def _on_edge(px, py, ring):
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i][:2], ring[(i + 1) % n][:2]
        d = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if d == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
    return False


def _block_of(px, py, blocks):
    best = None
    for _, props, parts, (x0, x1, y0, y1) in blocks:
        oid = props.get("OBJECTID")
        if oid is None or not (x0 <= px <= x1 and y0 <= py <= y1):
            continue
        if any(_crossings(px, py, part[0]) % 2 == 1 for part in parts):
            best = oid if best is None else min(best, oid)
    return best


def _region_of(px, py, regions, key):
    for _, props, parts, (x0, x1, y0, y1) in regions:
        if not (x0 <= px <= x1 and y0 <= py <= y1):
            continue
        for part in parts:
            if _crossings(px, py, part[0]) % 2 == 1 and not _on_edge(px, py, part[0]):
                if not any(_crossings(px, py, h) % 2 == 1 or _on_edge(px, py, h) for h in part[1:]):
                    return props.get(key)
    return None


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_hotspot_blocks_equal_plain_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    blocks = _layer(os.path.join(root, "block_features.parquet"))
    boroughs = _layer(os.path.join(root, "borough_features.parquet"))
    counts = {}
    kept = 0
    for r in pq.read_table(os.path.join(root, "taxi_trips.parquet")).to_pylist():
        d = _finite(r["trip_distance"])
        pts = [_finite(r[c]) for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")]
        if d is None or not (0 < d <= 1) or any(v is None for v in pts):
            continue
        ends = [(pts[0], pts[1]), (pts[2], pts[3])]
        located = [(_region_of(x, y, boroughs, "boroname"), _block_of(x, y, blocks)) for x, y in ends]
        if any(b is None or k is None for b, k in located):
            continue
        kept += 1
        for key in located:
            counts[key] = counts.get(key, 0) + 1
    want = []
    for boro in sorted({b for b, _ in counts}):
        rows = sorted(((k, n) for (b, k), n in counts.items() if b == boro), key=lambda t: (-t[1], t[0]))[:10]
        want += [(boro, i + 1, k, n) for i, (k, n) in enumerate(rows)]
    got = [tuple(r) for r in hotspots.hotspot_blocks(spark, root).orderBy("borough", "rank").collect()]
    assert got == want
    activity = hotspots.count_activity(spark, root)
    assert activity.groupBy().sum("n").first()[0] == 2 * kept


def test_streaming_counts_survive_a_restart(spark, data_root):
    from citygrid.streaming import jobs

    root = os.path.join(data_root, "sf0.001")
    data = CityData(spark, root)
    table = pq.read_table(os.path.join(root, "taxi_trips.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-0.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    like = data.path("taxi_trips")

    def run():
        src = jobs.stream_table(spark, like, landing, max_files_per_trigger=1)
        jobs.block_activity(data, src, out, ckpt).awaitTermination()

    run()
    first = spark.read.parquet(out).groupBy().sum("n").first()[0]
    pq.write_table(table.slice(half), os.path.join(landing, "part-1.parquet"))
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in hotspots.count_activity(spark, root).collect())
    assert first < sum(r[2] for r in want)
    assert got == want
    shutil.rmtree(work)
