"""The network jobs against the same rules in plain Python."""

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citygrid.plans import network
from citygrid.plans.catalog import CityData
from citygrid.plans.layers import projected_geom
from citygrid.functions.geo import project_point_struct


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def bare(text):
    if text is None:
        return None
    text = text.strip(" ")
    return text[1:-1].strip(" ") if len(text) > 1 and text[0] == text[-1] == '"' else text


def bike_time(text):
    for layout in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return datetime.strptime(text or "", layout)
        except ValueError:
            pass
    return None


def bike_trips(folder):
    rows = [{k: bare(v) for k, v in r.items()} for r in table(folder, "bike_trips")]
    return [r for r in rows if all(re.fullmatch("[0-9]+", r[k] or "") for k in ("start_station_id", "end_station_id"))]


def number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def stations(folder):
    found = []
    for r in table(folder, "bike_stations"):
        x, y = number(r["longitude"]), number(r["latitude"])
        if (r["test_station"] or "").strip().lower() != "true" and x is not None and y is not None:
            found.append((r["station_id"].strip(), x, y))
    return found


def test_relocations(spark, folder):
    trips = defaultdict(set)
    for r in bike_trips(folder):
        start, stop = bike_time(r["start_time"]), bike_time(r["stop_time"])
        if start and stop and re.fullmatch("[0-9]+", r["bike_id"] or ""):
            trips[r["bike_id"]].add((start, stop, r["start_station_id"], r["end_station_id"]))
    want = Counter()
    for own in map(sorted, trips.values()):
        want.update((a[3], b[2]) for a, b in zip(own, own[1:]) if a[3] != b[2])
    assert want
    assert {(r.from_station_id, r.to_station_id): r.n for r in network.bike_relocations(spark, folder).collect()} == want


def test_daily_swing(spark, folder):
    events = defaultdict(lambda: defaultdict(int))
    for r in bike_trips(folder):
        for station, time, change in ((r["start_station_id"], r["start_time"], -1), (r["end_station_id"], r["stop_time"], 1)):
            at = bike_time(time)
            if at:
                events[station, at.date()][at] += change
    docks = {r["station_id"].strip(): r["total_docks"] for r in table(folder, "bike_stations")}
    want = {}
    for (station, day), steps in events.items():
        balance = np.cumsum([steps[t] for t in sorted(steps)]).tolist()
        low, high = max(0, -min(balance)), max(0, max(balance))
        n = int(docks[station]) if (docks.get(station) or "").strip().isdigit() else None
        want[station, day] = (low, high, balance[-1], n, None if n is None else low + high > n)
    got = {(r.station_id, r.day): tuple(r)[2:] for r in network.station_daily_swing(spark, folder).collect()}
    assert got == want


def miles(x1, y1, x2, y2):
    a = math.sin(math.radians(y2 - y1) / 2) ** 2 + math.cos(math.radians(y1)) * math.cos(math.radians(y2)) * math.sin(math.radians(x2 - x1) / 2) ** 2
    return 2 * 3956 * math.asin(min(1, math.sqrt(a)))


def test_taxi_and_bike_times(spark, folder):
    places = stations(folder)

    def nearest(x, y):
        gap, station = min(((miles(x, y, a, b), s) for s, a, b in places if abs(b - y) < 0.01), default=(9, None))
        return station if gap <= 0.25 else None

    def clock(text):
        try:
            return datetime.strptime((text or "").strip(), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    taxi, bike = defaultdict(list), defaultdict(list)
    for r in table(folder, "taxi_trips"):
        spot = [number(r[c]) for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")]
        start, stop = clock(r["pickup_datetime"]), clock(r["dropoff_datetime"])
        if None not in (*spot, start, stop) and stop > start:
            pair = nearest(*spot[:2]), nearest(*spot[2:])
            if None not in pair and pair[0] != pair[1]:
                taxi[pair].append((stop - start).total_seconds())
    for r in bike_trips(folder):
        if re.fullmatch("-?[0-9]+", r["trip_duration"] or "") and r["start_station_id"] != r["end_station_id"]:
            bike[r["start_station_id"], r["end_station_id"]].append(int(r["trip_duration"]))
    want = {p: (len(taxi[p]), median(taxi[p]), len(bike[p]), median(bike[p])) for p in taxi.keys() & bike.keys()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in network.taxi_bike_travel_times(spark, folder).collect()}
    assert got == want


def test_reach_within_half_a_percent(spark, small_dir):
    data = CityData(spark, small_dir)
    spot = project_point_struct(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")))
    spots = np.array([tuple(r.p) for r in network.placed_stations(data).select(spot.alias("p")).collect()])
    zones = data.zones("neighborhoods").where("geom is not null").select("feature_idx", projected_geom(F.col("geom")).alias("geom")).collect()
    got = {r.feature_idx: r.share for r in network.station_reach_by_neighborhood(spark, small_dir).collect()}
    assert set(got) == {z.feature_idx for z in zones} and max(got.values()) > 0.2
    for z in zones:
        edges = np.array([(*a, *b) for part in z.geom for ring in part for a, b in zip(ring, ring[1:])])
        low, high = np.minimum(edges[:, :2].min(0), edges[:, 2:].min(0)), np.maximum(edges[:, :2].max(0), edges[:, 2:].max(0))
        near = spots[((spots > low - 1320) & (spots < high + 1320)).all(axis=1)]
        inside = reached = 0
        xs = np.linspace(low[0], high[0], 401)[:-1] + (high[0] - low[0]) / 800
        for y in np.linspace(low[1], high[1], 401)[:-1] + (high[1] - low[1]) / 800:
            e = edges[(edges[:, 1] > y) != (edges[:, 3] > y)]
            cut = e[:, 0] + (y - e[:, 1]) * (e[:, 2] - e[:, 0]) / (e[:, 3] - e[:, 1])
            held = (np.sum(cut[:, None] > xs, axis=0) % 2).astype(bool)
            close = (np.hypot(near[:, 0, None] - xs[held], near[:, 1, None] - y) <= 1320).any(axis=0)
            inside, reached = inside + held.sum(), reached + close.sum()
        assert got[z.feature_idx] == pytest.approx(reached / inside, abs=0.005)
